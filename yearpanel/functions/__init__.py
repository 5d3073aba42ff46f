"""Column expressions shared by the jobs; all are built-in Spark functions."""

from yearpanel.functions.columns import (
    broadcast_if_small,
    continent_of,
    correlation,
    decade_of,
    period_of,
    round_half_even_2,
    to_stored_decimal,
    to_stored_long,
)
