"""Column expressions shared by the jobs. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from kirana.functions.core import (category_path, haversine_km, leading_int, local_date, local_month, map_attribute,
                                   hours_between, leading_number, leading_price, patch_json, receipt_fields,
                                   local_to_utc, local_week_start, local_window, money, net_of_tax, net_of_tax_exact,
                                   null_safe_differs, order_cap, round_half_up, stable_id, utc_to_local,
                                   variant_key)

__all__ = ["category_path", "haversine_km", "leading_int", "local_date", "local_month", "local_to_utc", "map_attribute",
           "hours_between", "leading_int", "leading_number", "leading_price", "patch_json", "receipt_fields",
           "local_week_start", "local_window", "money", "net_of_tax", "net_of_tax_exact", "null_safe_differs", "order_cap",
           "round_half_up", "stable_id", "utc_to_local", "variant_key"]
