"""Lexicons used to score listing descriptions."""

# Terms that indicate a luxury property.
LUXURY_WORDS = (
    "luxury",
    "premium",
    "elegant",
    "stunning",
    "lavish",
    "opulent",
    "exclusive",
    "world-class",
    "magnificent",
    "breathtaking",
    "prestigious",
    "ultra",
    "high-end",
    "sophisticated",
    "palatial",
)

# Positive sentiment terms.
POSITIVE_WORDS = (
    "spacious",
    "bright",
    "airy",
    "modern",
    "renovated",
    "well-maintained",
    "peaceful",
    "quiet",
    "green",
    "certified",
    "vastu",
    "rera",
    "panoramic",
    "excellent",
    "prime",
    "ideal",
    "convenient",
    "affordable",
)

# Negative sentiment terms.
NEGATIVE_WORDS = (
    "noisy",
    "small",
    "cramped",
    "old",
    "dark",
    "limited",
    "tight",
    "dated",
    "basic",
    "rundown",
    "maintenance",
)

# Building and community amenities.
AMENITY_WORDS = (
    "pool",
    "gym",
    "clubhouse",
    "security",
    "backup",
    "parking",
    "garden",
    "jogging",
    "tennis",
    "squash",
    "badminton",
    "kids",
    "spa",
    "concierge",
    "ev",
    "solar",
    "rooftop",
    "library",
    "business",
)

# Phrases that state when a buyer can move in.
POSSESSION_PHRASES = ("ready to move", "under construction")

# Selling points that each get their own binary feature.
FEATURE_KEYWORDS = (
    "rera",
    "vastu",
    "metro",
    "school",
    "hospital",
    "mall",
    "park",
    "gym",
    "pool",
    "security",
    "corner",
    "green",
)

# Common listing words excluded from the word frequency chart.
STOP_WORDS = (
    "this",
    "that",
    "with",
    "from",
    "have",
    "will",
    "been",
    "very",
    "also",
    "more",
    "than",
    "they",
    "their",
    "make",
    "room",
    "area",
    "unit",
    "located",
    "near",
)
