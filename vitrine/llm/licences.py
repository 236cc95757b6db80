"""Detect each file's licence from its own notices, falling back to the nearest licence file up the directory tree.

Notices are matched to templates by cosine similarity of sparse TF-IDF vectors over unigrams and bigrams, computed
as a join on terms. Notices are deduplicated before scoring. Inheritance is resolved by joining each distinct
directory to its ancestors that contain a licence file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    desc,
    explode,
    get,
    inline,
    isnull,
    length,
    lit,
    log,
    lower,
    md5,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from vitrine.llm.corpus import pack_original_columns, unpack_with_results
from vitrine.llm.expressions import let
from vitrine.llm.licence_templates import PROPRIETARY, TEMPLATES
from vitrine.llm.workspace import Materializer, scratch_tables, store
from vitrine.operators.lookup import Dimension
from vitrine.operators.ranking import first_per_group
from vitrine.session import get_shuffle_partitions

UNRECOGNISED = "NOASSERTION"

LICENCE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][a-z0-9-]+(\.\d+)*)?(\.(lesser|md|rst|txt))?\z"
# A notice must contain one of these keywords. Matched against lowercased text.
LICENCE_KEYWORD_PATTERN = (
    "licen[cs]|copyright|rights reserved|public domain|(?:released|distributed) under"
)
# Comment styles used for licence headers: /* */, <!-- -->, and consecutive lines starting with #, //, -- or ;.
COMMENT_PATTERN = r"(?m)/\*(?:[^*]++|\*(?!/))*+|<!--(?:[^-]++|-(?!->))*+|(?:^[ \t]*+(?:#|//|--|;).*+\R?)++"
# The copyright holder is stripped because it does not help identify the licence.
COPYRIGHT_HOLDER_PATTERN = r"(?:copyright|©)(?:\h|\(c\)|©)++\d{4}.*?(?=all rights reserved|licen[cs]ed under|\R|\z)"


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Detect the licence of each row in ``files``, which has a ``text`` and a slash-separated ``path``.

    Candidate notices are lines and comments anywhere in a file that contain a licence keyword. For licence files,
    paragraphs and the full text are also considered. The notice most similar to a template is selected, but any
    licence takes precedence over a bare "All rights reserved". Adds ``licence``, its ``similarity``, and
    ``licence_path``, the file that declares it. ``inherited`` is true if the licence comes from the nearest licence
    file in the same or an ancestor directory.

    A licence file that matches no template yields ``NOASSERTION``, which overrides ancestor licences. Ties are
    broken alphabetically by licence, then path. Null or empty text has no notices, a null path inherits nothing,
    and all four columns are null if no licence is found. Duplicate rows get identical results, and empty input
    produces no rows.
    """
    path = col("path")
    file_key = struct(
        xxhash64(path).alias("name"), xxhash64("text").alias("content")
    ).alias("file")
    directory = regexp_extract(path, r"(?s)^(.*/)?", 1).alias("directory")
    with scratch_tables(files.sparkSession) as materialize:
        notices = materialize(
            files.select(
                file_key, path, directory, explode(_extract_notices()).alias("notice")
            )
        )
        hashed = notices.withColumn("digest", unhex(md5("notice")))
        distinct = hashed.select("digest", "notice").distinct()
        nearest = materialize(
            nearest_templates(distinct, templates, materialize).filter(
                col("similarity") >= min_similarity
            )
        )
        matched = Dimension(nearest, ["digest"]).attach_to(
            hashed.drop("notice"), ["file"]
        )
        candidates = matched.filter(
            col("licence").isNotNull() | path.rlike(LICENCE_FILE_PATTERN)
        )
        best = first_per_group(
            candidates.fillna({"licence": UNRECOGNISED}), ["file"], _precedence()
        )
        declared = store(
            best.select(
                "file", "directory", struct("licence", "similarity", path).alias("own")
            )
        )
        inherited = store(
            _nearest_licence_files(
                files.select(directory).dropna().distinct(), declared, materialize
            )
        )

    joined = Dimension(declared.drop("directory"), ["file"]).attach_to(
        pack_original_columns(files, file_key, directory), ["file"]
    )
    joined = Dimension(inherited, ["directory"]).attach_to(joined, ["file"])
    resolved = coalesce("own", "above")
    return unpack_with_results(
        joined,
        licence=resolved["licence"],
        similarity=resolved["similarity"],
        licence_path=resolved["path"],
        inherited=when(resolved.isNotNull(), isnull("own")),
    )


def nearest_templates(
    notices: DataFrame, templates: Sequence[tuple[str, str]], materialize: Materializer
) -> DataFrame:
    """Return the ``licence`` and ``similarity`` of the closest template to each ``notice``, keyed by ``digest``.

    IDF is based on the number of licences that use a term. Out-of-vocabulary terms get the maximum IDF, so
    unrelated text lowers the similarity. Notices that share no term with any template are omitted.
    """
    num_licences = len({licence for licence, _ in templates})
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    texts = notices.sparkSession.createDataFrame(
        rows, "template int, licence string, notice string"
    ).coalesce(1)

    def compute_tfidf(counts: DataFrame, doc_freq: Column, id_col: str) -> DataFrame:
        weights = counts.withColumn(
            "weight",
            (1 + log("count")) * (1 + log((1 + num_licences) / (1 + doc_freq))),
        )
        l2_norm = sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy(id_col)))
        return weights.withColumn("weight", col("weight") / l2_norm)

    term_stats = _term_counts(texts).withColumn(
        "users", size(collect_set("licence").over(Window.partitionBy("term")))
    )
    posting = struct("template", "licence", col("weight").alias("template_weight"))
    by_term = compute_tfidf(term_stats, col("users"), "template").groupBy(
        "term", "users"
    )
    inverted_index = Dimension(
        materialize(by_term.agg(collect_list(posting).alias("postings"))), ["term"]
    )

    # Repartition explicitly: notices are small until exploded into terms, so Spark would use too few tasks.
    repartitioned = notices.repartition(
        get_shuffle_partitions(notices.sparkSession), "digest"
    )
    notice_terms = inverted_index.attach_to(_term_counts(repartitioned), ["digest"])
    vectors = compute_tfidf(notice_terms, coalesce("users", lit(1)), "digest")
    shared_terms = vectors.select("digest", "weight", inline("postings")).groupBy(
        "digest", "template", "licence"
    )
    similarities = shared_terms.agg(
        F.round(F.sum(col("weight") * col("template_weight")), 6).alias("similarity")
    )
    return first_per_group(
        similarities, ["digest"], [desc("similarity"), "licence"]
    ).drop("template")


def _extract_notices() -> Column:
    def extract_candidates(text: Column) -> Column:
        snippets = concat(
            split(text, "\n"), regexp_extract_all(text, lit(COMMENT_PATTERN), 0)
        )
        blocks = array_append(split(text, r"\n\s*\n"), text)
        passages = when(is_licence_file, concat(snippets, blocks)).when(
            text.rlike(LICENCE_KEYWORD_PATTERN), snippets
        )
        keyword_matches = F.filter(
            passages, lambda passage: passage.rlike(LICENCE_KEYWORD_PATTERN)
        )
        return transform(
            keyword_matches,
            lambda passage: regexp_replace(passage, COPYRIGHT_HOLDER_PATTERN, " "),
        )

    is_licence_file = col("path").rlike(LICENCE_FILE_PATTERN)
    notices = coalesce(let(lower("text"), extract_candidates), array())
    # Add an empty notice so that a licence file is retained even if nothing in it is recognised.
    return array_union(
        notices, when(is_licence_file, array(lit(""))).otherwise(array())
    )


def _term_counts(notices: DataFrame) -> DataFrame:
    """Explode each ``notice`` into one row per ``term`` (unigram or bigram) with its ``count``."""

    def add_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return concat(words, array_compact(bigrams))

    normalized = replace(lower("notice"), lit("licenc"), lit("licens"))
    words = regexp_extract_all(normalized, lit(r"\d++(?:\.\d++)*+|\p{L}+"), 0)
    exploded = notices.withColumn("term", explode(let(words, add_bigrams))).drop(
        "notice"
    )
    return exploded.groupBy(*exploded.columns).count()


def _nearest_licence_files(
    directories: DataFrame, declared: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return each ``directory`` covered by a licence file, with the nearest such file's result in ``above``."""

    def ancestor_paths(segments: Column) -> Column:
        return transform(
            segments,
            lambda _, depth: concat_ws("/", F.slice(segments, 1, depth), lit("")),
        )

    candidates = declared.select(col("directory").alias("ancestor"), "own", "own.*")
    best = first_per_group(
        candidates.filter(col("path").rlike(LICENCE_FILE_PATTERN)),
        ["ancestor"],
        _precedence(),
    )
    licence_lookup = Dimension(
        materialize(best.select("ancestor", col("own").alias("above"))), ["ancestor"]
    )
    ancestors = directories.withColumn(
        "ancestor", explode(let(split("directory", "/"), ancestor_paths))
    )
    licensed_ancestors = licence_lookup.attach_to(ancestors, ["directory"]).dropna(
        subset=["above"]
    )
    return first_per_group(
        licensed_ancestors, ["directory"], [length("ancestor").desc()]
    ).drop("ancestor")


def _precedence() -> list[Column | str]:
    licence = col("licence")
    return [
        licence == UNRECOGNISED,
        licence == PROPRIETARY,
        desc("similarity"),
        licence,
        "path",
    ]
