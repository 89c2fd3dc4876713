"""Data mining: duplicate account detection, market basket analysis and replacement recommendations."""

from orderflow.mining.accounts import link_duplicate_accounts
from orderflow.mining.baskets import (
    frequent_baskets,
    item_copurchase_rank,
    item_pair_affinity,
)
from orderflow.mining.choices import replacement_choices
from orderflow.mining.replacements import suggest_replacements

__all__ = [
    "frequent_baskets",
    "item_copurchase_rank",
    "item_pair_affinity",
    "link_duplicate_accounts",
    "replacement_choices",
    "suggest_replacements",
]
