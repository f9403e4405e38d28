"""Writers: labelled table outputs and idempotent keyed upserts to stores."""
