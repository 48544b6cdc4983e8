"""Column expressions shared by the jobs; all run inside the JVM."""

from creditlake.functions.money import exact_sum, round_half_up, rounded_total
from creditlake.functions.masking import mask_email, viewer_allowed, register_sql_functions
from creditlake.functions.labels import threshold_label, training_label

__all__ = [
    "exact_sum", "round_half_up", "rounded_total",
    
    "mask_email", "viewer_allowed", "register_sql_functions",
    "threshold_label", "training_label",
]
