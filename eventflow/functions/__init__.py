"""Column expressions shared by the jobs."""

from eventflow.functions.text import (
    exact_time_ms,
    is_whole_number,
    split_dropping_trailing,
    strict_double,
    strict_int,
    tuple_text,
    whole_number,
)

__all__ = ["exact_time_ms", "is_whole_number", "split_dropping_trailing", "strict_double",
           "strict_int", "tuple_text", "whole_number"]
