"""Corpus operators with production settings, each exposed as ``query(spark, data_dir)`` over a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.llm.decontamination import find_contamination
from rotorwatch.llm.html_extraction import extract_main_text
from rotorwatch.llm.language import fit_language_profiles
from rotorwatch.llm.lexical_search import Bm25, build_index
from rotorwatch.llm.line_dedup import remove_repeated_chunks
from rotorwatch.llm.mixing import assign_cyclic_weights, plan_mix
from rotorwatch.llm.quality import QualityModel, fit_quality_model
from rotorwatch.llm.sharding import assign_shards
from rotorwatch.llm.simhash import find_near_duplicate_groups
from rotorwatch.llm.substring_dedup import remove_repeated_passages
from rotorwatch.llm.url_filter import classify_urls, build_rule_table
from rotorwatch.llm.vector_search import quantize, top_k
from rotorwatch.llm.whitening import Center, fit_whitening
from rotorwatch.llm.words import split_words
from rotorwatch.parallel import ensure_min_partitions
from rotorwatch.sources.tables import read_table
from rotorwatch.workspace import materialize

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
SOURCE_WEIGHTS = (5, 2, 1)
ALLOWED_URLS = ("com/", "www.example.com/en/")
BLOCKED_URLS = ("example.com/en/", "net/es/", "net/fr/")
VECTOR_SCALE = 256
QUERY_EVERY = 50
NEIGHBOURS = 5
PASSAGE_WORDS = 13
GRID_SCALE, GRID_ORIGIN = 64, 1_000_000
WHITENED_COMPONENTS = 16
LANGUAGE_FOLDS, HELD_OUT_FOLD = 4, 2
SEARCH_SCORING = Bm25(k1_tenths=20, b_percent=50)
SEARCH_HITS = 50


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 40 shards of equal row count, with its stored size and checksum."""
    text = F.col("text")
    return assign_shards(read_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        (
            F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
            + RECORD_OVERHEAD_BYTES
        ).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with cyclic source weights of 5, 2, 1 and at most three copies each."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = F.col("size") * F.col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule. Unmatched URLs are allowed."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"),
        build_rule_table(spark, ALLOWED_URLS, BLOCKED_URLS),
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def texts_without_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the multi-line chunks that occur earlier in the corpus."""
    deduped = remove_repeated_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped.select("doc_id", "text", "n_lines", "n_removed")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other embeddings by inner product for each embedding whose id is a multiple of 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), VECTOR_SCALE).alias("embedding")
    )
    return top_k(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = extract_main_text(
        ensure_min_partitions(read_table(spark, data_dir, "pages"))
    )
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and civility probabilities and its ``keep`` flag."""
    docs = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    scored = quality_model(docs, read_table(spark, data_dir, "labels")).score(docs)
    return scored.select("doc_id", "keep", "quality_score", "civility_score")


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a classifier that rejects low-quality or toxic text, using the ``quality`` and ``toxic`` label columns."""
    return fit_quality_model(
        docs, labels.withColumn("civility", 1 - F.col("toxic")), ["quality", "civility"]
    )


def repeated_passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents; return word counts and a digest of the remaining words."""
    docs = ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(F.array_join(split_words(F.col("text")), " "), 256)
    return remove_repeated_passages(docs, PASSAGE_WORDS).select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        ensure_min_partitions(read_table(spark, data_dir, "documents"))
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items each document contains, verbatim or with different numbers, names or units."""
    docs = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    report = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return report.select(
        "doc_id",
        "contaminated",
        "matched_tokens",
        "reparameterised",
        "item_ids",
        "weak_item_ids",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 16 leading whitened components, one per row, with fit diagnostics.

    Embeddings are quantized to an integer grid, and the model is fitted on the deduplicated points.
    """
    quantized = F.transform(
        quantize(F.col("embedding"), GRID_SCALE), lambda value: value + GRID_ORIGIN
    )
    points = ensure_min_partitions(read_table(spark, data_dir, "embeddings")).select(
        "vec_id", quantized.alias("embedding")
    )
    distinct_points = materialize(points.select("embedding").distinct())
    model = fit_whitening(distinct_points, WHITENED_COMPONENTS, fill=GRID_ORIGIN)
    whitened = model.transform(points).withColumn(
        "deviation", _scaled_deviation(F.col("embedding"), model.center)
    )
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("position", "whitened")
    ).select(
        "vec_id",
        (F.col("position") + 1).alias("component"),
        F.lit(model.center.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(model.explained)
        .cast("array<double>")[F.col("position")]
        .alias("explained"),
        F.lit(model.identity_error(distinct_points)).alias("identity_error"),
    )


def _scaled_deviation(point: Column, center: Center) -> Column:
    """Return the exact squared distance from the mean times the squared row count, or null on 64-bit overflow."""

    def scaled_diff(value: Column, total: Column) -> Column:
        return F.try_subtract(
            F.try_multiply(F.coalesce(value, F.lit(center.fill)), F.lit(center.rows)),
            total,
        )

    sums = F.lit([str(total) for total in center.sums]).try_cast("array<long>")
    diffs = F.zip_with(point, sums, scaled_diff)
    return F.aggregate(
        diffs,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the corpus and marking the rest ``held_out``."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % LANGUAGE_FOLDS == HELD_OUT_FOLD
    docs = ensure_min_partitions(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "text", "lang", held_out.alias("held_out")
        )
    )
    profiles = fit_language_profiles(docs.filter("NOT held_out"))
    return profiles.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def best_matching_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    index = build_index(
        ensure_min_partitions(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    return index.search(
        read_table(spark, data_dir, "benchmark"), SEARCH_HITS, SEARCH_SCORING, "item_id"
    )
