"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from voltframe.functions.capacity import megawatts, plain_number, unit_class
from voltframe.functions.text import strip_space, null_tokens_to_null, title_words, thousands
from voltframe.functions.classify import (
    primary_tag, hydro_type, merit_block, marginal_cost, block_label,
)
from voltframe.functions.matching import matches_term, any_matches_term, loose_power_like, strict_power_like

__all__ = [
    "megawatts", "plain_number", "unit_class", "strip_space", "null_tokens_to_null",
    "title_words", "thousands", "primary_tag", "hydro_type", "merit_block",
    "marginal_cost", "block_label", "matches_term", "any_matches_term",
    "loose_power_like", "strict_power_like",
]
