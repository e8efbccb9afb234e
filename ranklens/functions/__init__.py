"""Column expressions shared by the warehouse and the analyses."""

from ranklens.functions.text import artist_id, item_key, joined_names, norm, cut_chars, short_label
from ranklens.functions.numbers import valid_playcount, reciprocal_rank_units

__all__ = ["artist_id", "item_key", "joined_names", "norm", "cut_chars", "short_label", "valid_playcount", "reciprocal_rank_units",
           ]
