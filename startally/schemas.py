"""Declared schemas of the stored tables. Uniqueness and foreign key constraints are not enforced."""

BUSINESSES = "business_id string, full_address string, categories string"
REVIEWS = "review_id string, user_id string, business_id string, stars double"
PLACES = "place string"

# An archived raw delivery: one row per text line, with the ID of its source file.
DELIVERED_LINES = "file_id bigint, line string"

# One row per review delivery. Edits and redeliveries appear as separate rows.
REVIEW_FEED = (
    "delivery_id bigint, review_id string, user_id string, business_id string, stars double, "
    "reviewed_at timestamp, received_at timestamp"
)

# One row per change to the business directory. An upsert contains the full new listing.
BUSINESS_CHANGES = (
    "change_id bigint, business_id string, change_type string, full_address string, "
    "categories string, changed_at timestamp"
)

TABLES = {
    "businesses": BUSINESSES,
    "reviews": REVIEWS,
    "places": PLACES,
    "business_lines": DELIVERED_LINES,
    "review_lines": DELIVERED_LINES,
    "review_feed": REVIEW_FEED,
    "business_changes": BUSINESS_CHANGES,
}
