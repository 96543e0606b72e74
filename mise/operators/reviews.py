"""Review text analytics: flatten scrapes, clean text, word sets, lexicon sentiment, dates and trends.

Every step is a column expression over one review row (Java regular
expressions inside whole-stage code generation), so the work is spread over
all partitions of the exploded review table; nothing is grouped per
restaurant except the final statistics, which use partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mise.functions.columns import conform, count_if
from mise.sources.raw import read_raw

# ---------------------------------------------------------------- unify

UNIFY_REVIEWS_SCHEMA = (
    "scrape_id bigint, pos int, location_id bigint, restaurant_name string, is_competitor boolean, "
    "platform string, scraped_at timestamp_ntz, reviewer string, date_text string, overall double, food double, "
    "service double, ambience double, text string"
)

UNIFY_REVIEWS_SQL = """
WITH s AS (SELECT * FROM review_scrapes WHERE success AND reviews IS NOT NULL),
e AS (SELECT s.*, CAST(g.i - 1 AS INT) AS pos FROM s, generate_series(1, len(s.reviews.review_texts)) g(i))
SELECT scrape_id, pos, location_id, restaurant_name, is_competitor, platform, scraped_at,
  reviews.names[pos + 1] AS reviewer, reviews.dates[pos + 1] AS date_text,
  nullif(reviews.overall_ratings[pos + 1], 0) AS overall, nullif(reviews.food_ratings[pos + 1], 0) AS food,
  nullif(reviews.service_ratings[pos + 1], 0) AS service, nullif(reviews.ambience_ratings[pos + 1], 0) AS ambience,
  reviews.review_texts[pos + 1] AS text
FROM e
"""


def unify_reviews_of(scrapes: DataFrame) -> DataFrame:
    s = scrapes.filter(F.col("success") & F.col("reviews").isNotNull())
    x = s.select("*", F.posexplode("reviews.review_texts").alias("pos", "text"))

    def at(field: str) -> Column:
        return F.get(F.col(f"reviews.{field}"), F.col("pos"))

    def rating(field: str) -> Column:
        return F.nullif(at(field), F.lit(0.0))

    out = x.select(
        "scrape_id", "pos", "location_id", "restaurant_name", "is_competitor", "platform", "scraped_at",
        at("names").alias("reviewer"), at("dates").alias("date_text"),
        rating("overall_ratings").alias("overall"), rating("food_ratings").alias("food"),
        rating("service_ratings").alias("service"), rating("ambience_ratings").alias("ambience"), "text")
    return conform(out, UNIFY_REVIEWS_SCHEMA)


def unify_reviews(spark: SparkSession, root: str) -> DataFrame:
    """One row per scraped review with its ratings; short rating lists pad with null, 0 means none."""
    return unify_reviews_of(read_raw(spark, root, "review_scrapes"))


def failed_scrapes_by_platform(spark: SparkSession, root: str) -> DataFrame:
    s = read_raw(spark, root, "review_scrapes")
    return s.groupBy("platform").agg(F.count(F.lit(1)).alias("scrapes"),
                                     count_if(~F.col("success")).alias("failed"))


# ---------------------------------------------------------------- cleaning

# White space as Python's str.split() sees it (ASCII and Unicode spaces and separators).
WHITESPACE = r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
# Emoji and pictograph blocks removed from review text.
EMOJI = (r"[\x{1F600}-\x{1F64F}\x{1F300}-\x{1F5FF}\x{1F680}-\x{1F6FF}\x{1F1E0}-\x{1F1FF}"
         r"\x{1F900}-\x{1F9FF}\x{1FA00}-\x{1FA6F}\x{1FA70}-\x{1FAFF}\x{2702}-\x{27B0}]")
# Unicode general category C: control, format, unassigned, private use, surrogate.
OTHER_CHARS = r"\p{C}"
MAX_REVIEW_CHARS = 1500
MIN_REVIEW_CHARS = 10


def _cleaned(c) -> Column:
    t = F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))
    t = F.trim(F.regexp_replace(t, WHITESPACE, " "))
    t = F.regexp_replace(t, EMOJI, "")
    t = F.translate(t, "“”‘’", "\"\"''")
    t = F.regexp_replace(t, OTHER_CHARS, "")
    return F.regexp_replace(t, WHITESPACE, " ")


def whole_clean_text(c) -> Column:
    """The cleaned text in its whole length."""
    return F.trim(_cleaned(c))


def clean_text(c) -> Column:
    # over MAX_REVIEW_CHARS code points: keep the first MAX - 3 and append '...'
    t = F.regexp_replace(_cleaned(c), r"(?s)^(.{%d}).{4,}$" % (MAX_REVIEW_CHARS - 3), "$1...")
    return F.trim(t)


CLEAN_REVIEWS_SCHEMA = (
    "scrape_id bigint, pos int, location_id bigint, restaurant_name string, clean_text string, length int, "
    "status string"
)


def clean_reviews_of(reviews: DataFrame) -> DataFrame:
    # The cleaned text comes out of a generator so that it is computed once per review: a plain
    # projection would be inlined by the optimizer into every filter and column that reads it.
    out = reviews.select("*", F.inline(F.array(F.struct(clean_text("text").alias("clean_text")))))
    out = out.withColumn("length", F.length("clean_text"))
    out = out.withColumn("status", F.when(F.col("clean_text") == "", "empty")
                         .when(F.col("length") < MIN_REVIEW_CHARS, "short").otherwise("kept"))
    return out


def clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned text of every review and its status: kept, empty or short."""
    return conform(clean_reviews_of(unify_reviews(spark, root)), CLEAN_REVIEWS_SCHEMA)


# ---------------------------------------------------------------- word sets

# Words dropped from word sets.
STOP_WORDS = (
    "the a an and or but in on at to for of with by is was are were be been being have has had do does did will "
    "would could should may might can this that these those i we you they it my our your their its very really "
    "so just also as if when where"
).split()
# Runs of a-z that touch no other letter, digit or underscore.
ASCII_WORD = r"(?<![\p{L}\p{N}_])[a-z]+(?![\p{L}\p{N}_])"
MIN_WORD_CHARS = 3


def word_set(c) -> Column:
    words = F.regexp_extract_all(F.lower(F.col(c) if isinstance(c, str) else c), F.lit(ASCII_WORD), 0)
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    kept = F.filter(words, lambda w: (F.length(w) >= MIN_WORD_CHARS) & ~F.array_contains(stop, w))
    return F.array_sort(F.array_distinct(kept))


REVIEW_WORD_SETS_SCHEMA = "scrape_id bigint, pos int, words array<string>"


def review_word_sets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sorted content words of each cleaned review (ASCII words longer than two letters)."""
    c = clean_reviews_of(unify_reviews(spark, root))
    return conform(c.withColumn("words", word_set("clean_text")), REVIEW_WORD_SETS_SCHEMA)


# ---------------------------------------------------------------- sentiment

# Lexicon of the sentiment score; each word counts once when it occurs anywhere in the lower-cased text.
POSITIVE_WORDS = (
    "amazing excellent fantastic great awesome delicious perfect outstanding loved beautiful fresh friendly best "
    "wonderful incredible superb exceptional good nice tasty recommend enjoy impressed favorite"
).split()
NEGATIVE_WORDS = (
    "terrible horrible awful bad worst disappointing poor overpriced slow rude cold bland mediocre disgusting "
    "inedible undercooked overcooked"
).split()
POSITIVE_BAND = 0.6


def lexicon_hits(text: Column, words) -> Column:
    t = F.lower(F.coalesce(text, F.lit("")))
    return sum((F.when(t.contains(w), 1).otherwise(0) for w in words), F.lit(0)).cast("int")


def sentiment_band(score) -> Column:
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s >= POSITIVE_BAND, "positive").when(s >= 0, "neutral").when(s < 0, "negative")


def with_sentiment(df: DataFrame, text: str = "text") -> DataFrame:
    out = df.select("*", lexicon_hits(F.col(text), POSITIVE_WORDS).alias("pos_hits"),
                    lexicon_hits(F.col(text), NEGATIVE_WORDS).alias("neg_hits"))
    total = F.col("pos_hits") + F.col("neg_hits")
    out = out.withColumn("score", F.when(total == 0, F.lit(0.0))
                         .otherwise((F.col("pos_hits") - F.col("neg_hits")) / total))
    return out.withColumn("band", sentiment_band("score"))


REVIEW_SENTIMENT_SCHEMA = "scrape_id bigint, pos int, pos_hits int, neg_hits int, score double, band string"

REVIEW_SENTIMENT_SQL = f"""
WITH u AS ({UNIFY_REVIEWS_SQL}),
h AS (SELECT scrape_id, pos, lower(coalesce(text, '')) AS t FROM u),
c AS (SELECT scrape_id, pos,
  CAST({" + ".join(f"CAST(contains(t, '{w}') AS INT)" for w in POSITIVE_WORDS)} AS INT) AS pos_hits,
  CAST({" + ".join(f"CAST(contains(t, '{w}') AS INT)" for w in NEGATIVE_WORDS)} AS INT) AS neg_hits FROM h)
SELECT *, CASE WHEN pos_hits + neg_hits = 0 THEN 0.0 ELSE (pos_hits - neg_hits) / (pos_hits + neg_hits) END AS score,
  CASE WHEN (CASE WHEN pos_hits + neg_hits = 0 THEN 0.0 ELSE (pos_hits - neg_hits) / (pos_hits + neg_hits) END) >= 0.6
    THEN 'positive' WHEN (CASE WHEN pos_hits + neg_hits = 0 THEN 0.0 ELSE (pos_hits - neg_hits) / (pos_hits + neg_hits) END) >= 0
    THEN 'neutral' ELSE 'negative' END AS band FROM c
"""


def review_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon sentiment score (pos - neg) / (pos + neg) of every scraped review, with its band."""
    return conform(with_sentiment(unify_reviews(spark, root)), REVIEW_SENTIMENT_SCHEMA)


# ---------------------------------------------------------------- dates

# English month names, January first.
MONTHS = ("january february march april may june july august september october november december").split()
_REL = r"^(\d+)\s+(day|week|month|year)s?\s+ago$"
_MON = r"^(" + "|".join(MONTHS) + r")\s+(\d{4})$"
_ISO = r"^\d{4}-\d{2}-\d{2}$"


def review_date(date_text, scraped_at) -> tuple[Column, Column]:
    """(date, precision) of a free-text review date; relative phrases count back from the scrape."""
    t = F.lower(F.trim(F.col(date_text) if isinstance(date_text, str) else date_text))
    base = F.to_date(F.col(scraped_at) if isinstance(scraped_at, str) else scraped_at)
    n = F.regexp_extract(t, _REL, 1).try_cast("int")
    n = F.when(n <= 100_000, n)  # more has no date in the calendar, or none that a review could have
    unit = F.regexp_extract(t, _REL, 2)
    rel = (F.when(unit == "day", F.date_sub(base, n)).when(unit == "week", F.date_sub(base, n * 7))
           .when(unit == "month", F.add_months(base, -n)).when(unit == "year", F.add_months(base, -12 * n)))
    rel = F.when(rel >= F.lit("0001-01-01").cast("date"), rel)
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.regexp_extract(t, _MON, 1)).cast("int")
    mon = F.try_make_timestamp_ntz(F.regexp_extract(t, _MON, 2).cast("int"), month_no, F.lit(1), F.lit(0),
                                   F.lit(0), F.lit(0))
    iso = F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd")))
    d = (F.when(t.rlike(_ISO), iso).when(t.rlike(_REL), rel).when(t.rlike(_MON), F.to_date(mon)))
    precision = (F.when(t.rlike(_ISO) & iso.isNotNull(), "day").when(t.rlike(_REL) & rel.isNotNull(), "relative")
                 .when(t.rlike(_MON) & mon.isNotNull(), "month"))
    return d, precision


REVIEW_DATES_SCHEMA = "scrape_id bigint, pos int, review_date date, date_precision string"

REVIEW_DATES_SQL = f"""
WITH u AS ({UNIFY_REVIEWS_SQL}), t AS (SELECT scrape_id, pos, lower(trim(date_text)) AS t, CAST(scraped_at AS DATE) AS b FROM u),
p AS (SELECT *, regexp_extract(t, '{_REL}', 1) AS n, regexp_extract(t, '{_REL}', 2) AS unit,
  list_position([{", ".join(f"'{m}'" for m in MONTHS)}], regexp_extract(t, '{_MON}', 1)) AS mno,
  regexp_extract(t, '{_MON}', 2) AS yr FROM t)
SELECT scrape_id, pos,
  CASE WHEN regexp_matches(t, '{_ISO}') THEN TRY_CAST(t AS DATE)
       WHEN regexp_matches(t, '{_REL}') THEN CAST(CASE unit WHEN 'day' THEN b - CAST(n AS INT) * INTERVAL 1 DAY
         WHEN 'week' THEN b - CAST(n AS INT) * INTERVAL 7 DAY WHEN 'month' THEN b - CAST(n AS INT) * INTERVAL 1 MONTH
         ELSE b - CAST(n AS INT) * INTERVAL 1 YEAR END AS DATE)
       WHEN regexp_matches(t, '{_MON}') THEN make_date(CAST(yr AS INT), mno, 1) END AS review_date,
  CASE WHEN regexp_matches(t, '{_ISO}') AND TRY_CAST(t AS DATE) IS NOT NULL THEN 'day'
       WHEN regexp_matches(t, '{_REL}') THEN 'relative' WHEN regexp_matches(t, '{_MON}') THEN 'month' END AS date_precision
FROM p
"""


def review_dates(spark: SparkSession, root: str) -> DataFrame:
    """Calendar date of each review from its free-text date ('2025-01-03', '3 weeks ago', 'January 2025')."""
    u = unify_reviews(spark, root)
    d, p = review_date("date_text", "scraped_at")
    return conform(u.select("*", d.alias("review_date"), p.alias("date_precision")), REVIEW_DATES_SCHEMA)


# ---------------------------------------------------------------- trend statistics

REVIEW_TREND_STATS_SCHEMA = (
    "location_id bigint, restaurant_name string, reviews bigint, rated bigint, estimated bigint, "
    "mean_rating double, mean_sentiment double, positive_share double, negative_share double"
)


def with_estimated_rating(df: DataFrame) -> DataFrame:
    """rating = given overall (> 0), else (s + 1) * 2 + 1 rounded to one decimal when s != 0, else none."""
    est = F.round((F.col("score") + 1) * 2 + 1, 1)
    return df.select(
        "*", F.when(F.col("overall") > 0, F.col("overall"))
        .when(F.col("score") != 0, est).alias("rating"),
        ((F.col("overall").isNull() | (F.col("overall") <= 0)) & (F.col("score") != 0)).alias("is_estimated"))


def trend_stats_of(scored: DataFrame) -> DataFrame:
    r = with_estimated_rating(scored)
    agg = r.groupBy("location_id", "restaurant_name").agg(
        F.count(F.lit(1)).alias("reviews"), count_if(F.col("overall") > 0).alias("rated"),
        count_if("is_estimated").alias("estimated"),
        F.avg(F.when(F.col("rating") > 0, F.col("rating"))).alias("mean_rating"),
        F.avg("score").alias("mean_sentiment"),
        F.avg((F.col("score") >= POSITIVE_BAND).cast("double")).alias("positive_share"),
        F.avg((F.col("score") < 0).cast("double")).alias("negative_share"))
    return conform(agg, REVIEW_TREND_STATS_SCHEMA)


REVIEW_TREND_STATS_SQL = f"""
WITH u AS ({UNIFY_REVIEWS_SQL}), s AS ({REVIEW_SENTIMENT_SQL}),
j AS (SELECT u.location_id, u.restaurant_name, u.overall, s.score,
  CASE WHEN u.overall > 0 THEN u.overall WHEN s.score <> 0 THEN round((s.score + 1) * 2 + 1, 1) END AS rating,
  (u.overall IS NULL OR u.overall <= 0) AND s.score <> 0 AS est
  FROM u JOIN s USING (scrape_id, pos))
SELECT location_id, restaurant_name, count(*) AS reviews, count(*) FILTER (WHERE overall > 0) AS rated,
  count(*) FILTER (WHERE est) AS estimated, avg(rating) FILTER (WHERE rating > 0) AS mean_rating,
  avg(score) AS mean_sentiment, avg(CASE WHEN score >= 0.6 THEN 1.0 ELSE 0.0 END) AS positive_share,
  avg(CASE WHEN score < 0 THEN 1.0 ELSE 0.0 END) AS negative_share
FROM j GROUP BY 1, 2
"""


def review_trend_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rating and sentiment statistics per restaurant, estimating missing ratings from sentiment."""
    return trend_stats_of(with_sentiment(unify_reviews(spark, root)))


# ---------------------------------------------------------------- histogram and competitors

RATING_HISTOGRAM_SCHEMA = "location_id bigint, restaurant_name string, bin int, bin_lower double, reviews bigint"

RATING_HISTOGRAM_SQL = f"""
WITH u AS ({UNIFY_REVIEWS_SQL}), b AS (SELECT *, CAST(least(floor(overall / 0.5) + 1, 10) AS INT) AS bin
  FROM u WHERE overall > 0)
SELECT location_id, restaurant_name, bin, (bin - 1) * 0.5 AS bin_lower, count(*) AS reviews FROM b GROUP BY 1, 2, 3
"""


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Ten half-star bins of given ratings per restaurant (5.0 and above in the last bin)."""
    u = unify_reviews(spark, root).filter(F.col("overall") > 0)
    u = u.withColumn("bin", F.least(F.floor(F.col("overall") / 0.5) + 1, F.lit(10)).cast("int"))
    agg = u.groupBy("location_id", "restaurant_name", "bin").agg(F.count(F.lit(1)).alias("reviews"))
    return conform(agg.withColumn("bin_lower", (F.col("bin") - 1) * 0.5), RATING_HISTOGRAM_SCHEMA)


COMPETITOR_COMPARISON_SCHEMA = (
    "location_id bigint, restaurant_name string, is_competitor boolean, reviews bigint, mean_rating double, "
    "mean_sentiment double, positive_share double, rank int, gap_to_best double"
)

COMPETITOR_COMPARISON_SQL = f"""
WITH t AS ({REVIEW_TREND_STATS_SQL}),
c AS (SELECT location_id, restaurant_name, bool_or(is_competitor) AS is_competitor FROM review_scrapes GROUP BY 1, 2)
SELECT t.location_id, t.restaurant_name, c.is_competitor, reviews, mean_rating, mean_sentiment, positive_share,
  CAST(row_number() OVER (PARTITION BY t.location_id ORDER BY mean_rating DESC NULLS LAST, t.restaurant_name) AS INT) AS rank,
  max(mean_rating) OVER (PARTITION BY t.location_id) - mean_rating AS gap_to_best
FROM t JOIN c USING (location_id, restaurant_name)
"""


def competitor_comparison_of(trend: DataFrame, scrapes: DataFrame) -> DataFrame:
    comp = scrapes.groupBy("location_id", "restaurant_name").agg(
        F.bool_or("is_competitor").alias("is_competitor"))
    j = trend.join(comp, ["location_id", "restaurant_name"])
    w = Window.partitionBy("location_id")
    j = j.withColumn("rank", F.row_number().over(
        w.orderBy(F.col("mean_rating").desc_nulls_last(), F.col("restaurant_name"))))
    j = j.withColumn("gap_to_best", F.max("mean_rating").over(w) - F.col("mean_rating"))
    return conform(j, COMPETITOR_COMPARISON_SCHEMA)


def competitor_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Each location's own restaurant beside its scraped competitors: rating, sentiment, rank, gap to best."""
    return competitor_comparison_of(review_trend_stats(spark, root), read_raw(spark, root, "review_scrapes"))


# ---------------------------------------------------------------- category benchmark

BENCHMARK_CATEGORIES = ("food", "service", "ambience")

CATEGORY_BENCHMARK_SCHEMA = (
    "location_id bigint, category string, main_score double, competitor_avg double, competitors bigint, best_performer string, "
    "best_score double, gap double"
)

CATEGORY_BENCHMARK_SQL = f"""
WITH k AS (SELECT location_id, restaurant_name, coalesce(bool_or(is_competitor), false) AS rival FROM review_scrapes GROUP BY ALL),
u AS (SELECT location_id, restaurant_name, c.category, CASE c.category WHEN 'food' THEN food WHEN 'service' THEN service
    ELSE ambience END AS rating FROM ({UNIFY_REVIEWS_SQL}), (VALUES ('food'), ('service'), ('ambience')) c(category)),
s AS (SELECT u.location_id, u.restaurant_name, category, rival, sum(rating) AS total, count(*) AS n, avg(rating) AS score
  FROM u JOIN k ON u.location_id = k.location_id AND u.restaurant_name IS NOT DISTINCT FROM k.restaurant_name
  WHERE rating > 0 GROUP BY ALL),
g AS (SELECT location_id, category, sum(total) FILTER (WHERE NOT rival) / sum(n) FILTER (WHERE NOT rival) AS main_score,
  avg(score) FILTER (WHERE rival) AS competitor_avg, count(*) FILTER (WHERE rival) AS competitors,
  arg_min(restaurant_name, (-score, restaurant_name)) AS best_performer, max(score) AS best_score FROM s GROUP BY ALL)
SELECT *, main_score - competitor_avg AS gap FROM g
"""


def category_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Food, service and ambience ratings of each location against its competitors, with the best restaurant."""
    scrapes = read_raw(spark, root, "review_scrapes")
    rivals = scrapes.groupBy("location_id", F.col("restaurant_name").alias("name")).agg(
        F.coalesce(F.bool_or("is_competitor"), F.lit(False)).alias("rival")).withColumnRenamed("location_id", "place")
    ratings = F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).alias("rating")) for c in BENCHMARK_CATEGORIES])
    scores = unify_reviews_of(scrapes).select("location_id", "restaurant_name", F.inline(ratings)).filter("rating > 0").groupBy(
        "location_id", "restaurant_name", "category").agg(
        F.sum("rating").alias("total"), F.count(F.lit(1)).alias("n"), F.avg("rating").alias("score"))
    scores = scores.join(rivals, (F.col("location_id") == F.col("place")) & F.col("restaurant_name").eqNullSafe(F.col("name")))
    own = ~F.col("rival")
    out = scores.groupBy("location_id", "category").agg(
        F.try_divide(F.sum(F.when(own, F.col("total"))), F.sum(F.when(own, F.col("n")))).alias("main_score"),
        F.avg(F.when(~own, F.col("score"))).alias("competitor_avg"), count_if("rival").alias("competitors"),
        F.min_by("restaurant_name", F.struct(-F.col("score"), "restaurant_name")).alias("best_performer"),
        F.max("score").alias("best_score"))
    return conform(out.withColumn("gap", F.col("main_score") - F.col("competitor_avg")), CATEGORY_BENCHMARK_SCHEMA)


# ---------------------------------------------------------------- review cards

REVIEW_CARDS_SCHEMA = (
    "location_id bigint, restaurant_name string, platform string, reviewer string, date_text string, candidates bigint, text string"
)


def accepted_cards(reviews: DataFrame) -> DataFrame:
    """Review cards with the longest text scraped for each; cards without a text of ten characters are dropped.

    A card is what one reviewer wrote about a restaurant on one platform and date; every scrape of it offers a
    candidate text.  Reviews without a reviewer's name are cards of their own.
    """
    text = F.trim("text")
    nameless = F.when(F.col("reviewer").isNull(), F.struct("scrape_id", "pos"))
    cards = reviews.groupBy(
        "location_id", "restaurant_name", "platform", "reviewer", "date_text", nameless.alias("nameless")).agg(
        F.count(F.lit(1)).alias("candidates"), F.max_by(text, F.struct(F.length(text), text)).alias("text"))
    return conform(cards.filter(F.length("text") >= MIN_REVIEW_CHARS), REVIEW_CARDS_SCHEMA)


def review_card_acceptance(spark: SparkSession, root: str) -> DataFrame:
    """Every scraped review card that has a real text, with the longest one."""
    return accepted_cards(unify_reviews(spark, root))


# ---------------------------------------------------------------- rating text

# Words for the steps of a five-step scale, from 1 up; "very" goes half a step further from the middle.
SCALE_WORDS = (
    ("terrible", "awful", "horrible"),
    ("below average", "poor", "bad"),
    ("average", "okay", "fair"),
    ("above average", "good"),
    ("excellent", "outstanding", "perfect"),
)


def parse_rating_label(label) -> Column:
    """A review site's rating text as a number from 0 to 5; text without a rating gives 0.

    Reads, in this order, a share of a maximum ("4 of 5", "9/10"), tenths in a style name ("bubble_45"), a
    number up to 5 ("4.5 stars") and words ("very good").
    """
    t = F.lower(F.coalesce(F.col(label) if isinstance(label, str) else label, F.lit("")))
    number = r"(\d+(?:\.\d+)?)"
    share = number + r"\s*(?:/|(?:out )?of)\s*" + number
    value, most = (F.regexp_extract(t, share, i).try_cast("double") for i in (1, 2))
    tenths = F.regexp_extract(t, r"[a-z]_(\d\d)\b", 1).try_cast("double") / 10
    alone = F.regexp_extract(t, r"(?<![\d.])" + number, 1).try_cast("double")
    steps = {word: step for step, words in enumerate(SCALE_WORDS, 1) for word in words}
    words = r"\b(very )?(" + "|".join(sorted(steps, key=len, reverse=True)) + r")\b"
    step = F.element_at(F.create_map(*[F.lit(x) for pair in steps.items() for x in pair]), F.regexp_extract(t, words, 2))
    further = F.when(F.regexp_extract(t, words, 1) != "", F.signum(step - 3) / 2).otherwise(0)
    rating = F.coalesce(F.when(most == 5, value).otherwise(F.try_divide(value * 5, most)), tenths, alone,
                        F.when(step.isNotNull(), F.least(F.greatest(step + further, F.lit(1)), F.lit(5))), F.lit(0))
    return F.when(rating.between(0, 5), rating.cast("double")).otherwise(F.lit(0.0))


RATING_TEXT_PARSE_SCHEMA = "scrape_id bigint, pos int, label string, rating double"


def rating_text_parse_of(labels: DataFrame) -> DataFrame:
    """Parse a ``label`` column of rating text into a 0-5 ``rating``."""
    return conform(labels.withColumn("rating", parse_rating_label("label")), RATING_TEXT_PARSE_SCHEMA)
