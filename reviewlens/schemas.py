"""Fixed schemas of the typed tables and of the staged records."""

from pyspark.sql import types as T

EMBEDDED_REVIEW = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("rating", T.LongType()),
    T.StructField("votes", T.LongType()),
    T.StructField("helpful", T.LongType()),
])

REVIEWS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("profile_name", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("score", T.FloatType()),
    T.StructField("helpfulness_agreed", T.IntegerType()),
    T.StructField("helpfulness_reviewed", T.IntegerType()),
    T.StructField("reviewed_at", T.TimestampType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("product_group", T.StringType()),
    T.StructField("reviews", T.ArrayType(EMBEDDED_REVIEW)),
    T.StructField("sales_rank", T.LongType()),
    T.StructField("similar_items", T.ArrayType(T.StringType())),
    T.StructField("title", T.StringType()),
])

REVIEW_COLUMNS = [f.name for f in REVIEWS.fields]
PRODUCT_COLUMNS = [f.name for f in PRODUCTS.fields]

# The eight keys of a review record in the dump, mapped to typed columns.
REVIEW_DUMP_KEYS = {
    "product_id": "product/productId",
    "user_id": "review/userId",
    "profile_name": "review/profileName",
    "helpfulness": "review/helpfulness",
    "score": "review/score",
    "time": "review/time",
    "summary": "review/summary",
    "text": "review/text",
}

# Staged review JSON: every value is read as a string.
STAGED_REVIEW = T.StructType([T.StructField(k, T.StringType()) for k in REVIEW_DUMP_KEYS.values()])

# Staged product JSON: nested fields are kept as raw JSON text and typed later,
# so a field of the wrong shape becomes null instead of spoiling its row.
STAGED_PRODUCT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ASIN", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("group", T.StringType()),
    T.StructField("salesrank", T.StringType()),
    T.StructField("similar_items", T.StringType()),
    T.StructField("categories", T.StringType()),
    T.StructField("reviews", T.StringType()),
])

DUMP_LINES = T.StructType([
    T.StructField("dump_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
