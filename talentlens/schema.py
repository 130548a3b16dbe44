"""Declared schemas and the fixed vocabularies of the profile model.

Every value here is a default: the jobs take them as parameters, so a team can
change the category list, the keyword list or the tier cuts without code edits.
"""

from __future__ import annotations

from pyspark.sql import types as T

EXPERIENCE_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("title", T.StringType()),
            T.StructField("company", T.StringType()),
            T.StructField("description", T.StringType()),
        ]
    )
)
EDUCATION_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("degree", T.StringType()),
            T.StructField("field", T.StringType()),
            T.StructField("title", T.StringType()),
        ]
    )
)
LANGUAGES_TYPE = T.ArrayType(
    T.StructType([T.StructField("subtitle", T.StringType()), T.StructField("title", T.StringType())])
)
POSTS_TYPE = T.ArrayType(T.StructType([T.StructField("title", T.StringType())]))
COMPANY_TYPE = T.StructType([T.StructField("name", T.StringType())])

# The thirteen profile fields, in stored order, with their types.
PROFILE_FIELDS: list[tuple[str, T.DataType]] = [
    ("name", T.StringType()),
    ("url", T.StringType()),
    ("city", T.StringType()),
    ("country_code", T.StringType()),
    ("about", T.StringType()),
    ("position", T.StringType()),
    ("current_company", COMPANY_TYPE),
    ("experience", EXPERIENCE_TYPE),
    ("education", EDUCATION_TYPE),
    ("languages", LANGUAGES_TYPE),
    ("posts", POSTS_TYPE),
    ("followers", T.LongType()),
    ("recommendations_count", T.LongType()),
]
PROFILE_FIELD_NAMES = [n for n, _ in PROFILE_FIELDS]

# A crawled profile fetch: key, the thirteen fields, and the fetch time.
PROFILE_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), False)]
    + [T.StructField(n, t) for n, t in PROFILE_FIELDS]
    + [T.StructField("fetched_at", T.TimestampType(), False)]
)

SUBMISSION_SCHEMA = T.StructType(
    [
        T.StructField("submission_id", T.LongType()),
        T.StructField("profile_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

RESULT_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

# The twenty job categories ("meta-jobs") that demand is scraped for.
CATEGORIES = [
    "Leadership", "Product", "Engineering", "DataScience", "Operations", "Marketing",
    "Sales", "Design", "Support", "Finance", "Resources", "Research", "Healthcare",
    "Education", "Security", "Logistics", "Legal", "Quality", "Management", "Content",
]
FALLBACK_CATEGORY = "Miscellaneous"

# Seniority keywords; a token that contains any of them as a substring is a hit.
SENIORITY_KEYWORDS = [
    "avp", "board", "cdo", "ceo", "cfo", "chair", "chairman", "chairwoman", "chancellor",
    "chief", "cio", "cmo", "coo", "cpo", "cro", "cso", "cto", "dean", "director", "evp",
    "executive", "head", "partner", "president", "principal", "provost", "rvp", "senior",
    "svp", "treasurer", "vp",
]

# Fields counted by the completeness percentage.
COMPLETENESS_FIELDS = [
    "about", "city", "country_code", "current_company", "education", "experience",
    "followers", "id", "languages", "name", "position", "posts", "recommendations_count",
]

# Score cuts between tiers 0..4 and the tier names.
TIER_CUTS = (5.0, 10.0, 15.0, 20.0)
TIER_NAMES = ["bad", "below average", "average", "above average", "good"]
STRONG_TIERS = (3, 4)

# Improvement codes, in output order.
SUGGESTION_CODES = [
    "no_education", "no_company", "no_languages", "no_posts",
    "no_recommendations", "no_position", "low_followers", "no_experience",
]
LOW_FOLLOWERS = 20

# What each improvement code tells a member.
SUGGESTION_SENTENCES = {
    "no_education": "Add your education: degree, field and school.",
    "no_company": "Name the company you work for.",
    "no_languages": "List the languages you speak.",
    "no_posts": "Write a post about your work.",
    "no_recommendations": "Ask a colleague for a recommendation.",
    "no_position": "State your current position.",
    "low_followers": "Connect with more people to gain followers.",
    "no_experience": "Describe the jobs you have held.",
}

# One message per advice rank; any other rank gets UNKNOWN_MESSAGE.
RANK_MESSAGES = {
    100: "Excellent profile: nothing left to improve.",
    4: "Strong profile: a few details would complete it.",
    3: "Good profile: fill the missing sections to reach the top tier.",
    2: "Average profile: several sections need work.",
    1: "Below-average profile: add the missing sections listed below.",
    0: "Weak profile: start with the suggestions below.",
}
UNKNOWN_MESSAGE = "Unknown"

VECTOR_DIM = 200
TEXT_EMBED_DIM = 128
FEATURE_DIM = TEXT_EMBED_DIM + 5
