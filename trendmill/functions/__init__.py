"""Column expressions used across the library; all are built-in Spark functions."""

from trendmill.functions.hashing import keyed_uniform
from trendmill.functions.parsing import lenient_date, lenient_double
from trendmill.functions.poisson import poisson_cdf_table, poisson_quantile
from trendmill.functions.text import NA_TOKENS, null_if_na, split_tokens, strip_unicode

__all__ = [
    "NA_TOKENS",
    "keyed_uniform",
    "lenient_date",
    "lenient_double",
    "null_if_na",
    "poisson_cdf_table",
    "poisson_quantile",
    "split_tokens",
    "strip_unicode",
]
