"""Listing column names, grouped by role."""

LABEL = "price"

# Model inputs, in feature-vector order.
FEATURES = (
    "accommodates",
    "bedrooms",
    "number_of_reviews",
    "reviews_per_month",
    "review_scores_rating",
    "number_of_reviews_l30d",
    "number_of_reviews_ltm",
    "beds",
    "availability_30",
    "availability_60",
    "availability_90",
    "availability_365",
    "bathrooms_text",
    "minimum_nights",
    "maximum_nights",
)

MODEL_COLUMNS = (LABEL, *FEATURES)
TYPED_MODEL_FIELDS = ", ".join(f"{name} double" for name in MODEL_COLUMNS)

# Composite key of a staged record.
LISTING_KEY = ("listing_id", "snapshot_date")

# Columns that remain strings, in schema order.
TEXT_COLUMNS = (
    "market",
    "title",
    "description",
    "neighbourhood",
    "property_type",
    "room_type",
)

# Columns ingested as strings that hold numeric or boolean values, in schema order.
NUMERIC_COLUMNS = (
    "host_id",
    "host_response_rate",
    "host_acceptance_rate",
    "host_listings_count",
    "host_total_listings_count",
    "accommodates",
    "bathrooms",
    "bathrooms_text",
    "bedrooms",
    "beds",
    "price",
    "minimum_nights",
    "maximum_nights",
    "minimum_minimum_nights",
    "maximum_minimum_nights",
    "minimum_maximum_nights",
    "maximum_maximum_nights",
    "minimum_nights_avg_ntm",
    "maximum_nights_avg_ntm",
    "has_availability",
    "availability_30",
    "availability_60",
    "availability_90",
    "availability_365",
    "number_of_reviews",
    "number_of_reviews_ltm",
    "number_of_reviews_l30d",
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_location",
    "review_scores_value",
    "instant_bookable",
    "calculated_host_listings_count",
    "calculated_host_listings_count_entire_homes",
    "calculated_host_listings_count_private_rooms",
    "calculated_host_listings_count_shared_rooms",
    "reviews_per_month",
)

# Numeric columns parsed as doubles: all except the host id and the two boolean flags.
DOUBLE_COLUMNS = tuple(
    name
    for name in NUMERIC_COLUMNS
    if name not in ("host_id", "has_availability", "instant_bookable")
)
