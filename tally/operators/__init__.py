"""Table-level operators: DataFrame in, DataFrame out, built-in expressions only."""

from tally.operators.tags import explode_tags, filter_by_tag
from tally.operators.aggregate import count_by, mean_by, sum_by
from tally.operators.rank import check_k, report_positions, top_k, top_k_per_group
from tally.operators.join import join_ratings
from tally.operators.validate import require_valid
from tally.operators.calendar import with_weekday
from tally.operators.decimals import with_fixed_decimal
from tally.operators.arrival import with_prior_max

__all__ = [
    "explode_tags",
    "filter_by_tag",
    "count_by",
    "mean_by",
    "sum_by",
    "check_k",
    "report_positions",
    "top_k",
    "top_k_per_group",
    "join_ratings",
    "require_valid",
    "with_weekday",
    "with_fixed_decimal",
    "with_prior_max",
]
