"""Column expressions shared by the operators (all JVM-side built-ins)."""

from emberflow.functions.text import java_split, utf16_length, java_double_text
from emberflow.functions.order import hottest_key, hottest_struct
