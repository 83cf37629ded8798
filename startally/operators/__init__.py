"""Generic DataFrame operators with no business- or review-specific logic.

All are skew-tolerant: work stays distributed when a single key holds a large share of the rows.
"""
