"""Table operators shared by the jobs: first/last row per key, ordered lists, keyed
diffs, upserts and sparse patches, reject splitting and global ordering."""

from kirana.operators.core import (apply_patch, collect_ordered, delete_matching, hot_keys, keep_first, keep_last,
                                   salted_lookup, split_rejects, upsert)
from kirana.operators.ordering import assign_batches, global_rank, running_totals

__all__ = ["apply_patch", "assign_batches", "collect_ordered", "delete_matching", "global_rank", "hot_keys",
           "keep_first", "keep_last", "running_totals", "salted_lookup", "split_rejects", "upsert"]
