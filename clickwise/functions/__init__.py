"""Built-in column expressions used by the analyses: classification, parsing and formatting."""

from clickwise.functions.actions import action_kind, category_ids, id_tokens
from clickwise.functions.ads import reject_reason, utc_day, utc_minute_label
from clickwise.functions.formatting import colon_key, json_pairs, percent_text

__all__ = [
    "action_kind",
    "category_ids",
    "colon_key",
    "id_tokens",
    "json_pairs",
    "percent_text",
    "reject_reason",
    "utc_day",
    "utc_minute_label",
]
