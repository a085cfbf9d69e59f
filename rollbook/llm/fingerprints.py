"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kolcz et al., 2004).

Each text is reduced to its distinct mid-frequency terms. Hashing these gives a digest that ignores
word order, case, stop words and rare noise. Additional digests each use a random subset of the
lexicon, so they are also unaffected by edits that only touch terms outside that subset.

This module uses only built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.columns import let, text_or_empty
from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import materialize

TERM = r"[\p{L}\p{N}]+"

# Fraction of the lexicon sampled for each digest. Smaller fractions tolerate larger edits.
LEXICON_SHARES = tuple(0.75**step for step in range(24))

# Lexicons up to this size are inlined in the query plan as a hash set; larger ones are joined.
INLINE_TERMS = 100_000

# A text with at least this fraction of common terms may be a duplicate that inflated their counts.
COPIED_SHARE = 0.8

_DRAWS = 2**20


@dataclass(frozen=True)
class Lexicon:
    """A DataFrame of `term` hashes, also collected as a list if small enough to inline."""

    table: DataFrame
    terms: Sequence[int] | None


def term_hashes(text: Column) -> Column:
    """Return 64-bit hashes of the distinct lowercased alphanumeric terms in `text`."""
    terms = F.regexp_extract_all(F.lower(text), F.lit(TERM), 0)
    return F.array_distinct(F.transform(terms, lambda term: F.xxhash64(term)))


def _lexicon_from_terms(terms: DataFrame) -> Lexicon:
    table = materialize(terms.select("term"))
    if table.count() > INLINE_TERMS:
        return Lexicon(table, None)
    return Lexicon(table, sorted(term for (term,) in table.collect()))


def _find_terms_inflated_by_duplicates(
    texts: DataFrame, common_terms: Lexicon, min_idf: float
) -> DataFrame:
    """Return the `common_terms` that are no longer common after excluding texts they dominate."""
    is_diverse = F.size("terms") < COPIED_SHARE * F.greatest("term_count", F.lit(1))
    # Emit one null sentinel per diverse text to count those texts in the same pass.
    terms = F.explode(
        F.when(is_diverse, F.array_append("terms", F.lit(None).cast("long")))
    )
    diverse_text_terms = _with_lexicon_terms(texts, common_terms).select(
        terms.alias("term")
    )
    counts = materialize(diverse_text_terms.groupBy("term").count())
    num_texts = counts.where(F.col("term").isNull()).agg(F.sum("count")).first()[0] or 0
    stop_words = counts.where(F.log(F.lit(num_texts) / F.col("count")) < min_idf)
    return common_terms.table.join(stop_words, "term", "left_anti")


def build_lexicon(
    documents: DataFrame, min_idf: float = 1.5, max_idf: float = 6.0
) -> Lexicon:
    """Select the terms whose IDF, ln(documents / document frequency), is in [min_idf, max_idf].

    All rows count, including duplicates; null texts have no terms. Regardless of corpus size, the
    lexicon has at most e^max_idf times as many terms as an average document has distinct terms.

    A large cluster of exact or near duplicates pushes all its terms below `min_idf`. Whatever the
    cluster's size, those terms are kept unless they are also below it in the rest of the corpus.
    """
    texts = documents.select(text_or_empty().alias("text"))
    terms = texts.select(F.explode(term_hashes(F.col("text"))).alias("term"))
    idf = F.log(F.lit(documents.count()) / F.col("count"))
    counts = materialize(terms.groupBy("term").count().where(idf <= max_idf))
    inflated_terms = _find_terms_inflated_by_duplicates(
        texts, _lexicon_from_terms(counts.where(idf < min_idf)), min_idf
    )
    return _lexicon_from_terms(
        counts.where(idf >= min_idf).select("term").union(inflated_terms)
    )


def _with_lexicon_terms(rows: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add `terms` (the lexicon terms in `text`) and `term_count` (its total distinct terms)."""
    if lexicon.terms is not None:
        term_literals = ",".join(f"{term}L" for term in lexicon.terms) or "NULL"
        rows = rows.withColumn("terms", term_hashes(F.col("text")))
        rows = rows.withColumn("term_count", F.size("terms"))
        return rows.withColumn(
            "terms", F.expr(f"filter(terms, term -> term IN ({term_literals}))")
        )
    rows = rows.withColumn("content", F.unhex(F.sha2("text", 256)))
    terms = rows.select("content", F.explode(term_hashes(F.col("text"))).alias("term"))
    matched_terms = lookup_join(terms, lexicon.table, ["term"], "left_semi")
    terms_by_text = matched_terms.groupBy("content").agg(
        F.collect_set("term").alias("terms")
    )
    joined = lookup_join(rows, terms_by_text, ["content"], "left")
    joined = joined.withColumn("term_count", F.size(term_hashes(F.col("text"))))
    return joined.withColumn("terms", F.coalesce("terms", F.array()))


def _term_sampling_hash(term: Column, lexicon_index: Column) -> Column:
    return F.pmod(F.xxhash64(term, lexicon_index), F.lit(_DRAWS))


def _fingerprint(terms: Column, text: Column, fractions: Sequence[float]) -> Column:
    def digest(subset: Column) -> Column:
        return F.when(
            F.size(subset) > 0, F.lpad(F.hex(F.xxhash64(subset)), 16, "0")
        ).otherwise("")

    def build_digests(sorted_terms: Column) -> Column:
        def digest_sample(threshold: Column, index: Column) -> Column:
            return let(
                F.filter(
                    sorted_terms,
                    lambda term: _term_sampling_hash(term, index) < threshold,
                ),
                digest,
            )

        thresholds = F.lit([round(fraction * _DRAWS) for fraction in fractions])
        joined_digests = F.array_join(F.transform(thresholds, digest_sample), "-")
        return F.when(F.size(sorted_terms) > 0, joined_digests).otherwise(
            digest(F.array(text))
        )

    return F.lower(let(F.sort_array(terms), build_digests))


def with_fingerprints(
    documents: DataFrame,
    lexicon: Lexicon,
    fractions: Sequence[float] = LEXICON_SHARES,
    text: str = "text",
    name: str = "fingerprint",
) -> DataFrame:
    """Add column `name`: a digest of the sorted terms of `text` per lexicon fraction, joined by `-`.

    A digest is empty if its lexicon subset contains none of the terms. A text with no lexicon terms
    gets a single digest of the raw text, so it matches only exact duplicates; null is treated as
    an empty string. Identical texts always have identical fingerprints. An existing `name` column
    is replaced; all other columns are preserved.
    """
    columns = F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias(
        "text"
    )
    rows = _with_lexicon_terms(documents.drop(name).select(*columns), lexicon)
    return rows.select(
        "row.*", _fingerprint(F.col("terms"), F.col("text"), fractions).alias(name)
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction (0 to 1) of matching digests, ignoring those empty on both sides."""

    def digests_match(a: Column, b: Column) -> Column:
        return F.when((a != "") | (b != ""), a.eqNullSafe(b))

    matches = F.array_compact(
        F.zip_with(F.split(left, "-"), F.split(right, "-"), digests_match)
    )
    return F.try_divide(F.size(F.array_remove(matches, False)), F.size(matches))
