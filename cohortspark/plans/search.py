"""Ready-made search, count and facet jobs over the sample index.

Access-controlled jobs filter to the documents the user may read before any
scoring, statistics or aggregation, so unreadable documents never influence
a result. The other jobs search the whole index, as an administrator would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.dates import normalize_created
from cohortspark.operators import aggs
from cohortspark.operators import search as q
from cohortspark.operators import bitmap_facets
from cohortspark.operators.access import access_filter, readable_snapshot_ids, trim_membership
from cohortspark.plans.common import EXAMPLE_USER, bm25_sql, visible_docs_sql
from cohortspark.sources.tables import read_table


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_docs")


def _visible(spark: SparkSession, data_dir: str, user: str) -> tuple[DataFrame, DataFrame]:
    readable = readable_snapshot_ids(read_table(spark, data_dir, "policies"), user)
    return access_filter(_docs(spark, data_dir), readable), readable


def _scored(hits: DataFrame, *extra: str) -> DataFrame:
    return hits.select("root_id", *extra, F.col("_score").alias("score"))


def secure_search(spark: SparkSession, data_dir: str, user: str = EXAMPLE_USER,
                  text: str = "Coastal harbour villages", size: int = 10) -> DataFrame:
    """Best hits of a text query among readable documents, membership trimmed."""
    visible, readable = _visible(spark, data_dir, user)
    hits = q.search(visible, q.MatchText("population_description", text))
    top = q.top_hits(hits, size)
    trimmed = trim_membership(top, readable, key="rank")
    return trimmed.select("rank", "root_id", F.col("_score").alias("score"), "snapshot_ids")


def cohort_facets(spark: SparkSession, data_dir: str, user: str = EXAMPLE_USER,
                  super_population: str = "NRD", size: int = 10) -> DataFrame:
    """Readable documents of one super-population, faceted by population."""
    visible, _ = _visible(spark, data_dir, user)
    hits = q.search(visible, q.Bool(filter=[q.Term("Super_Population", super_population)]))
    return aggs.terms_facet(hits, "Population", size)


READER_FACETS = ["Super_Population", "Population", "Phase1_E_Platform"]


def reader_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reader's facet counts over all documents they may see."""
    snapshot_bits, value_bits = bitmap_facets.document_bitmaps(_docs(spark, data_dir), READER_FACETS)
    return bitmap_facets.reader_facets(snapshot_bits, value_bits, read_table(spark, data_dir, "policies"))


def match_all(spark: SparkSession, data_dir: str, user: str = EXAMPLE_USER, boost: float = 2.0) -> DataFrame:
    """Every readable document with a constant boosted score."""
    visible, _ = _visible(spark, data_dir, user)
    return _scored(q.search(visible, q.MatchAll(boost)))


def term_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of one exact population value."""
    return _scored(q.search(_docs(spark, data_dir), q.Term("Population", "KLV")))


def terms_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of any of several exact population values."""
    return _scored(q.search(_docs(spark, data_dir), q.Terms("Population", ["KLV", "MRT", "osk"])))


def match_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose EBV coverage keyword equals a number taken as text."""
    return _scored(q.search(_docs(spark, data_dir), q.MatchKeyword("EBV_Coverage", 6)))


def match_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """BM25-ranked documents holding any query token in their description."""
    return _scored(q.search(_docs(spark, data_dir), q.MatchText("population_description", "Coastal harbour ÑANDÚ")))


def match_text_and(spark: SparkSession, data_dir: str) -> DataFrame:
    """BM25-ranked documents holding every query token in their description."""
    clause = q.MatchText("population_description", "Highland  FAMILIES oskel", operator="and")
    return _scored(q.search(_docs(spark, data_dir), clause))


def range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose EBV coverage text lies in a text range."""
    hits = q.search(_docs(spark, data_dir), q.Range("EBV_Coverage", gte="10", lt="20"))
    return _scored(hits, "EBV_Coverage")


def wildcard_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose sample id matches a glob, with a boosted score."""
    return _scored(q.search(_docs(spark, data_dir), q.Wildcard("sample", "NA0?00*1", boost=1.5)))


def field_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents holding a platform value and at least one membership id."""
    clause = q.Bool(must=[q.Exists("Phase1_E_Platform")], filter=[q.Exists("snapshot_ids")])
    return _scored(q.search(_docs(spark, data_dir), clause))


def match_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with a description token within one edit of a query token."""
    clause = q.Fuzzy("population_description", "Harbur", fuzziness=1, prefix_length=1)
    return _scored(q.search(_docs(spark, data_dir), clause))


def match_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose description holds a phrase's tokens in order."""
    return _scored(q.search(_docs(spark, data_dir), q.Phrase("population_description", "River  DELTA communities")))


def bool_must_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text and term clauses that must hold, plus a non-scoring platform filter."""
    clause = q.Bool(must=[q.MatchText("population_description", "river delta"), q.Term("Super_Population", "STH")],
                    filter=[q.Term("Phase1_E_Platform", "SOLD")])
    return _scored(q.search(_docs(spark, data_dir), clause))


def boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text matches, demoted when they also belong to one population."""
    clause = q.Boosting(q.MatchText("population_description", "island households"),
                        q.Term("Population", "PLW"), negative_boost=0.3)
    return _scored(q.search(_docs(spark, data_dir), clause))


def bool_should_not(spark: SparkSession, data_dir: str) -> DataFrame:
    """At least two of three scored clauses, excluding documents with a platform."""
    clause = q.Bool(should=[q.Term("Super_Population", "EST"), q.Term("Population", "YRV"),
                            q.MatchText("population_description", "oasis town")],
                    minimum_should_match=2, must_not=[q.Exists("Phase1_E_Platform")])
    return _scored(q.search(_docs(spark, data_dir), clause))


def top_hits(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """The ten best BM25 hits of a description query, ties by root key."""
    hits = q.search(_docs(spark, data_dir), q.MatchText("population_description", "valley coastal towns"))
    return q.top_hits(hits, size).select("rank", "root_id", F.col("_score").alias("score"))


def count_hits(spark: SparkSession, data_dir: str, user: str = EXAMPLE_USER) -> DataFrame:
    """Number of readable documents in one super-population."""
    visible, _ = _visible(spark, data_dir, user)
    return q.count_hits(q.search(visible, q.Term("Super_Population", "NRD")))


def text_search_facets(spark: SparkSession, data_dir: str, user: str = EXAMPLE_USER) -> DataFrame:
    """Facet all readable matches of a text query, whatever the hit limit."""
    visible, _ = _visible(spark, data_dir, user)
    hits = q.search(visible, q.MatchText("population_description", "lake villages"))
    return aggs.terms_facet(hits, "Super_Population", 10)


def sort_page_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """One page of documents ordered by EBV coverage, nulls last."""
    return q.sort_page(_docs(spark, data_dir), "EBV_Coverage", offset=20, size=10,
                       fields=["root_id", "EBV_Coverage"])


def agg_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten sequencing-centre values by document count."""
    return aggs.terms_facet(_docs(spark, data_dir), "Phase1_LC_Centers", 10, value_name="value")


def agg_value_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of values of sample, family, EBV coverage and membership ids."""
    return aggs.value_counts(_docs(spark, data_dir), {
        "sample_count": "sample", "family_id_count": "family_id", "ebv_count": "EBV_Coverage",
        "snapshot_id_count": "snapshot_ids"})


def agg_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest root key and greatest EBV coverage text, in binary order."""
    return aggs.max_values(_docs(spark, data_dir), {"max_root_id": "root_id", "max_ebv": "EBV_Coverage"})


def agg_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of one super-population's documents and their greatest root key."""
    return aggs.filter_agg(_docs(spark, data_dir), F.col("Super_Population") == "EST", "root_id")


def agg_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max, sum, mean and distinct count of EBV coverage read as a number."""
    return aggs.numeric_stats(_docs(spark, data_dir), "EBV_Coverage")


def agg_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per 10-wide bucket of EBV coverage read as a number."""
    return aggs.histogram(_docs(spark, data_dir), "EBV_Coverage", 10.0)


def agg_nested_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three populations inside each super-population, with parent counts."""
    return aggs.nested_terms(_docs(spark, data_dir), "Super_Population", "Population", 3)


def approx_distinct_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct families per super-population (HyperLogLog++)."""
    return aggs.approx_distinct(_docs(spark, data_dir), "Super_Population", "family_id")


def search_facets(spark: SparkSession, data_dir: str, user: str = EXAMPLE_USER,
                  text: str = "lake villages", size: int = 10) -> DataFrame:
    """Facet a user's readable text matches on several fields at once."""
    visible, _ = _visible(spark, data_dir, user)
    hits = q.search(visible, q.MatchText("population_description", text))
    return aggs.multi_terms_facets(hits, ["Super_Population", "Population", "Phase1_E_Platform"], size)


def created_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents per calendar month of their creation stamp."""
    docs = _docs(spark, data_dir).withColumn("created", normalize_created(F.col("date_created")))
    return aggs.date_histogram(docs, "created", "month").withColumnRenamed("bucket", "month")


# Reference SQL (DuckDB, tables as views) for the jobs above.

_VISIBLE = visible_docs_sql(EXAMPLE_USER)

SECURE_SEARCH_SQL = f"""
WITH readable AS (SELECT list(DISTINCT resource_id) AS ids FROM policies
                  WHERE resource_type = 'snapshot' AND policy = 'reader' AND member = '{EXAMPLE_USER}'),
hits AS ({bm25_sql(_VISIBLE, "population_description", ["coastal", "harbour", "villages"])})
SELECT (row_number() OVER (ORDER BY score DESC, root_id))::INTEGER AS rank, root_id, score,
       list_filter(snapshot_ids, lambda x: list_contains(r.ids, x)) AS snapshot_ids
FROM hits, readable r QUALIFY rank <= 10
"""

COHORT_FACETS_SQL = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, Population))::INTEGER AS rank, Population,
       count(*)::BIGINT AS doc_count
FROM ({_VISIBLE}) WHERE Super_Population = 'NRD' AND Population IS NOT NULL
GROUP BY Population QUALIFY rank <= 10
"""

MATCH_ALL_SQL = f"SELECT root_id, 2.0::DOUBLE AS score FROM ({_VISIBLE})"

TERM_MATCH_SQL = "SELECT root_id, 1.0::DOUBLE AS score FROM index_docs WHERE Population = 'KLV'"

TERMS_MATCH_SQL = "SELECT root_id, 1.0::DOUBLE AS score FROM index_docs WHERE Population IN ('KLV', 'MRT', 'osk')"

MATCH_KEYWORD_SQL = "SELECT root_id, 1.0::DOUBLE AS score FROM index_docs WHERE EBV_Coverage = '6'"

MATCH_TEXT_SQL = f"""SELECT root_id, score FROM ({bm25_sql("SELECT * FROM index_docs", "population_description",
                                                        ["coastal", "harbour", "ñandú"])})"""

MATCH_TEXT_AND_SQL = f"""SELECT root_id, score FROM ({bm25_sql("SELECT * FROM index_docs", "population_description",
                                                            ["highland", "families", "oskel"], operator="and")})"""

RANGE_FILTER_SQL = """SELECT root_id, EBV_Coverage, 1.0::DOUBLE AS score FROM index_docs
WHERE EBV_Coverage >= '10' AND EBV_Coverage < '20'"""

WILDCARD_MATCH_SQL = "SELECT root_id, 1.5::DOUBLE AS score FROM index_docs WHERE sample GLOB 'NA0?00*1'"

FIELD_EXISTS_SQL = """SELECT root_id, 1.0::DOUBLE AS score FROM index_docs
WHERE Phase1_E_Platform IS NOT NULL AND len(list_filter(snapshot_ids, lambda x: x IS NOT NULL)) > 0"""

MATCH_FUZZY_SQL = """SELECT root_id, 1.0::DOUBLE AS score FROM (
  SELECT root_id, list_transform(regexp_extract_all(coalesce(population_description, ''), '[\\p{L}\\p{N}]+'),
                                 lambda t: lower(t)) AS toks FROM index_docs)
WHERE len(list_filter(toks, lambda t: left(t, 1) = 'h' AND levenshtein(t, 'harbur') <= 1)) > 0"""

MATCH_PHRASE_SQL = """SELECT root_id, 1.0::DOUBLE AS score FROM (
  SELECT root_id, list_transform(regexp_extract_all(coalesce(population_description, ''), '[\\p{L}\\p{N}]+'),
                                 lambda t: lower(t)) AS toks FROM index_docs)
WHERE contains(' ' || array_to_string(toks, ' ') || ' ', ' river delta communities ')"""

BOOL_MUST_FILTER_SQL = f"""SELECT root_id, score + 1.0 AS score FROM (
  {bm25_sql("SELECT * FROM index_docs", "population_description", ["river", "delta"])})
WHERE Super_Population = 'STH' AND Phase1_E_Platform = 'SOLD'"""

BOOSTING_SQL = f"""SELECT root_id, CASE WHEN Population = 'PLW' THEN score * 0.3 ELSE score END AS score FROM (
  {bm25_sql("SELECT * FROM index_docs", "population_description", ["island", "households"])})"""

BOOL_SHOULD_NOT_SQL = f"""
SELECT root_id,
       (CASE WHEN Super_Population = 'EST' THEN 1.0 ELSE 0 END) + (CASE WHEN Population = 'YRV' THEN 1.0 ELSE 0 END)
       + score AS score
FROM ({bm25_sql("SELECT * FROM index_docs", "population_description", ["oasis", "town"], keep_all=True)})
WHERE coalesce(Super_Population = 'EST', false)::INT + coalesce(Population = 'YRV', false)::INT
      + (hits > 0)::INT >= 2
  AND Phase1_E_Platform IS NULL
"""

TOP_HITS_SQL = f"""SELECT (row_number() OVER (ORDER BY score DESC, root_id))::INTEGER AS rank, root_id, score FROM (
  {bm25_sql("SELECT * FROM index_docs", "population_description", ["valley", "coastal", "towns"])})
QUALIFY rank <= 10"""

COUNT_HITS_SQL = f"SELECT count(*)::BIGINT AS total FROM ({_VISIBLE}) WHERE Super_Population = 'NRD'"

TEXT_SEARCH_FACETS_SQL = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, Super_Population))::INTEGER AS rank, Super_Population,
       count(*)::BIGINT AS doc_count
FROM ({bm25_sql(_VISIBLE, "population_description", ["lake", "villages"])})
WHERE Super_Population IS NOT NULL GROUP BY Super_Population QUALIFY rank <= 10
"""

SORT_PAGE_SELECT_SQL = """
SELECT position, root_id, EBV_Coverage FROM (
  SELECT (row_number() OVER (ORDER BY EBV_Coverage ASC NULLS LAST, root_id))::BIGINT AS position, root_id,
         EBV_Coverage FROM index_docs) WHERE position BETWEEN 21 AND 30
"""

AGG_TERMS_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, Phase1_LC_Centers))::INTEGER AS rank,
       Phase1_LC_Centers AS value, count(*)::BIGINT AS doc_count
FROM index_docs WHERE Phase1_LC_Centers IS NOT NULL GROUP BY Phase1_LC_Centers QUALIFY rank <= 10
"""

AGG_VALUE_COUNT_SQL = """
SELECT count(sample)::BIGINT AS sample_count, count(family_id)::BIGINT AS family_id_count,
       count(EBV_Coverage)::BIGINT AS ebv_count,
       coalesce(sum(len(list_filter(snapshot_ids, lambda x: x IS NOT NULL))), 0)::BIGINT AS snapshot_id_count
FROM index_docs
"""

AGG_MAX_SQL = "SELECT max(root_id) AS max_root_id, max(EBV_Coverage) AS max_ebv FROM index_docs"

AGG_FILTER_SQL = """SELECT count(*) FILTER (WHERE Super_Population = 'EST')::BIGINT AS doc_count,
       max(root_id) FILTER (WHERE Super_Population = 'EST') AS max_root_id FROM index_docs"""

AGG_STATS_SQL = """
SELECT min(x) AS min_value, max(x) AS max_value, sum(x) AS sum_value, avg(x) AS avg_value,
       count(DISTINCT x)::BIGINT AS cardinality
FROM (SELECT try_cast(EBV_Coverage AS DOUBLE) AS x FROM index_docs)
"""

AGG_HISTOGRAM_SQL = """
SELECT (floor(x / 10) * 10)::DOUBLE AS bucket, count(*)::BIGINT AS doc_count
FROM (SELECT try_cast(EBV_Coverage AS DOUBLE) AS x FROM index_docs) WHERE x IS NOT NULL GROUP BY 1
"""

AGG_NESTED_BUCKETS_SQL = """
WITH pairs AS (SELECT Super_Population, Population, count(*) AS n FROM index_docs
               WHERE Super_Population IS NOT NULL GROUP BY ALL),
parents AS (SELECT Super_Population, sum(n)::BIGINT AS parent_count FROM pairs GROUP BY ALL),
ranked AS (SELECT Super_Population, Population, n,
                  row_number() OVER (PARTITION BY Super_Population ORDER BY n DESC, Population) AS rank
           FROM pairs WHERE Population IS NOT NULL)
SELECT p.Super_Population, p.parent_count, r.rank::INTEGER AS rank, r.Population, r.n::BIGINT AS doc_count
FROM parents p JOIN ranked r USING (Super_Population) WHERE r.rank <= 3
"""

SEARCH_FACETS_SQL = f"""
WITH hits AS ({bm25_sql(_VISIBLE, "population_description", ["lake", "villages"])}),
pairs AS (SELECT 'Super_Population' AS facet, Super_Population AS value FROM hits
          UNION ALL SELECT 'Population', Population FROM hits
          UNION ALL SELECT 'Phase1_E_Platform', Phase1_E_Platform FROM hits),
counts AS (SELECT facet, value, count(*)::BIGINT AS doc_count FROM pairs WHERE value IS NOT NULL GROUP BY ALL)
SELECT facet, (row_number() OVER (PARTITION BY facet ORDER BY doc_count DESC, value))::INTEGER AS rank, value,
       doc_count FROM counts QUALIFY rank <= 10
"""

CREATED_HISTOGRAM_SQL = """
SELECT date_trunc('month', created) AS month, count(*)::BIGINT AS doc_count FROM (
  SELECT CASE WHEN regexp_full_match(date_created, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(date_created, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(date_created, '[0-9]+') THEN epoch_ms(date_created::BIGINT) END AS created
  FROM index_docs) WHERE created IS NOT NULL GROUP BY 1
"""

READER_FACETS_SQL = """
WITH g AS (SELECT DISTINCT member, resource_id FROM policies WHERE resource_type = 'snapshot' AND policy = 'reader'),
d AS (SELECT row_number() OVER () AS rid, * FROM index_docs),
v AS (SELECT DISTINCT g.member, d.rid FROM (SELECT rid, unnest(snapshot_ids) AS sid FROM d) x JOIN g ON g.resource_id = x.sid JOIN d USING (rid)),
f AS (SELECT rid, 'Super_Population' AS field, Super_Population AS value FROM d
      UNION ALL SELECT rid, 'Population', Population FROM d
      UNION ALL SELECT rid, 'Phase1_E_Platform', Phase1_E_Platform FROM d)
SELECT member, field, value, count(*) AS doc_count FROM v JOIN f USING (rid) WHERE value IS NOT NULL GROUP BY ALL
"""
