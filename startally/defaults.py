"""Default parameters for the standard reports."""

CATEGORY_PLACE = "Palo Alto"
REVIEWER_PLACE = "Stanford"
TOP_K = 10
