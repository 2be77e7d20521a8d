"""Finding benchmark items in a corpus, even where their numbers, names and units were changed.

Numbers, names and units are slots. A window's template has a typed placeholder for each, and the windows of the corpus
are hash-joined with those of the benchmark by template. Windows that continue each other form an alignment, whose
slots must be filled consistently: a value that recurs in the item is replaced by the same value each time, and
different names stay different. A name or number of several words is one slot, and an amount comes before its unit.

Names are told by their capitals, which a copy may have changed. So both sides are also read *folded* to lower case,
where names are plain words.

A window of nearly nothing but slots would match any table of figures, so its template starts no match. The matches of
the item's other windows are extended over it, token by token. An item without such other windows is compared whole.

A stock phrase that many items and many documents share would pair them all. So the windows of an item that are most
common in the corpus, as far as they cannot make a finding by themselves, are compared only in documents that another
of its windows has matched. This prefix filter (Chaudhuri, Ganti and Kaushik, ICDE 2006) loses no finding.

A token is one long: the hash of its lower-cased text, with its kind in the two lowest bits and a mark in the third.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorwatch.functions.numbers import flag, quoted
from rotorwatch.llm.rows import field, let, prefix_with_row_key, restore_columns
from rotorwatch.operators.skew import fits_broadcast, skew_aware_join
from rotorwatch.sources.csv_text import with_column_computed_once
from rotorwatch.workspace import materialize

WORD, NUMBER, NAME, UNIT = range(4)
# Flags a slot that is often an ordinary word: a unit with no preceding number, or a capitalized opening word.
_WORDLIKE = 4

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()
# Symbols that are treated as units regardless of position.
CURRENCY_SIGNS = "$€£¥"
UNIT_SIGNS = f"%°{CURRENCY_SIGNS}"
# Units of length, mass, volume, time, speed, energy, data, money and proportion.
UNIT_WORDS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers kilometre
    kilometres inch inches ft foot feet yd yard yards mi mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons tonne tonnes
    ml l liter liters litre litres cup cups pint pints gallon gallons
    ms s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years
    mph kph j kj joule joules calorie calories w kw mw kwh watt watts volt volts
    byte bytes kb mb gb tb
    cent cents dollar dollars euro euros yen usd eur gbp percent degree degrees
""".split()

# English words that open a question or an instruction.
OPENING_WORDS = """
    what which who whose when where why how if is are was were do does did can the
    add calculate compute convert divide evaluate express find multiply round simplify solve subtract write
""".split()

# Scripts without spaces, in which each character is a token: Thai to Myanmar, Khmer, kana and Han.
_UNSPACED = r"\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_LETTER = rf"[a-z[\p{{L}}\p{{M}}&&[^{_UNSPACED}]]]"
# A cheap prefix check rules out most words before the full list of number words is tried.
_NUMBER_START = "".join(
    f"[{''.join(sorted(set(letters)))}]" for letters in zip(*NUMBER_WORDS)
)
_NUMBER_WORD = rf"(?i:(?={_NUMBER_START}))(?i:{'|'.join(NUMBER_WORDS)})(?!{_LETTER})"
_NUMBER = (
    rf"(?:[0-9]++(?:[.,/][0-9]++){{0,8}}|{_NUMBER_WORD})(?:[ -]{_NUMBER_WORD}){{0,8}}"
)
_NAME_WORD = (
    rf"(?=\p{{Lu}}\p{{Ll}})(?!(?i:{'|'.join(OPENING_WORDS)})(?!{_LETTER})){_LETTER}++"
)
_NAME = rf"{_NAME_WORD}(?:[ -](?!{_NUMBER_WORD}){_NAME_WORD}){{0,3}}"
_TOKEN = rf"(?![ ,.])(?:{_NUMBER}|{_NAME}|{_LETTER}++|\p{{L}}\p{{M}}*+|[{UNIT_SIGNS}])"
_SIGN_BEFORE_AMOUNT = rf"([{CURRENCY_SIGNS}])(?<![0-9] ?.) ?({_NUMBER})"
_CAPITALISED = r"^\p{Lu}\p{Ll}"
# The Bloom filter has at most 2 ** 21 64-bit words, giving a 1% false positive rate at ten million windows.
_FILTER_WORD_BITS = 21
# Hash width for a window's first token. Bounds the size of the lookup table from first token to window shapes.
_OPENING_BITS = 16
# Approximate chunk size in tokens. Each window refers to one chunk, which bounds row size regardless of text length.
_STRETCH_TOKENS = 128


@dataclass(frozen=True)
class DecontaminationOptions:
    """Match thresholds and column names for benchmark decontamination.

    A document is contaminated if matching windows cover ``min_tokens`` tokens of an item, or all of a shorter item.
    They must cover as many document tokens, so a phrase that the item repeats is not counted twice.

    A window spans ``window`` tokens, or the whole item if that is shorter. A window with fewer than ``min_words`` plain
    words is too generic as a template, so it counts only if its values also match, or where it extends the match of a
    window with enough words. An item with no such window is also matched on its full template. In that case its opening
    words must be unchanged, and so must its names if it has no plain words.

    All items are searched for, but matches that could be coincidental are reported as *weak*. These are template
    matches of an item that has only numbers and units or fewer than ``telling_tokens`` tokens, and exact matches of
    such a short item if it also has fewer than ``telling_characters`` alphanumeric characters.
    """

    window: int = 8
    min_tokens: int = 13
    min_words: int = 3
    telling_tokens: int = 5
    telling_characters: int = 16
    id_col: str = "doc_id"
    text_col: str = "text"
    item_id_col: str = "item_id"
    item_text_col: str = "text"

    def __post_init__(self):
        if min(self.window, self.min_tokens) < 1:
            raise ValueError("window and min_tokens must be positive.")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    options: DecontaminationOptions = DecontaminationOptions(),
) -> DataFrame:
    """Annotate each row with ``contaminated``, sorted ``item_ids``, ``matched_tokens`` and ``reparameterised``.

    ``matched_tokens`` is the highest token coverage of any matched item, or 0 if there is none. ``reparameterised`` is
    true if a match has changed slot values. Copies are detected regardless of case, or of punctuation and whitespace
    between tokens. ``weak_item_ids`` lists items with only a weak match, which does not count as contamination.

    Null and empty texts on either side never match, and long texts are not truncated. Each row is evaluated on its own
    text, even if its id is null or duplicated. An item with a null id counts as contamination but is not listed. An
    empty corpus yields no rows and an empty benchmark yields no matches. Existing columns with these names are replaced.
    """
    return restore_columns(
        _with_contamination(docs, benchmark, options),
        contaminated=F.col("matched_tokens").isNotNull(),
        item_ids=F.coalesce("item_ids", F.array()),
        matched_tokens=F.coalesce("matched_tokens", F.lit(0)),
        reparameterised=F.coalesce("reparameterised", F.lit(False)),
        weak_item_ids=F.coalesce("weak_item_ids", F.array()),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    options: DecontaminationOptions = DecontaminationOptions(),
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated and return the rest unchanged."""
    return restore_columns(
        _with_contamination(docs, benchmark, options).filter("matched_tokens IS NULL")
    )


def tokenize_with_types(text: Column) -> Column:
    """Tokenize the text into a map from the ``folded`` flag to that variant's typed tokens.

    In the original-case variant every capitalized word is treated as a name, since a sentence may start with one. Case
    folding only splits these names into words, so the text is tokenized once.
    """

    def is_number(word: Column) -> Column:
        first_word = F.substring_index(F.substring_index(word, " ", 1), "-", 1)
        return ((word < ":") & (word >= "0")) | first_word.isin(NUMBER_WORDS)

    def encode(raw_words: Column, lower_words: Column) -> Column:
        def encode_word(word: Column, index: Column) -> Column:
            is_definite_unit = word.isin(*UNIT_SIGNS) | is_number(
                F.get(lower_words, index - 1)
            )
            is_capitalized = (word != raw_words[index]) & raw_words[index].rlike(
                _CAPITALISED
            )
            unit_kind = (
                F.when(is_definite_unit, UNIT)
                .when(is_capitalized, NAME)
                .otherwise(UNIT | _WORDLIKE)
            )
            kind = (
                F.when(is_number(word), NUMBER)
                .when(word.isin(*UNIT_SIGNS, *UNIT_WORDS), unit_kind)
                .when(
                    is_capitalized,
                    F.when(word.isin(OPENING_WORDS), NAME | _WORDLIKE).otherwise(NAME),
                )
                .otherwise(WORD)
            )
            return _encode_token(word, kind)

        return let(
            F.transform(lower_words, encode_word),
            lambda tokens: _token_variants(tokens, lower_words),
        )

    return let(
        F.regexp_extract_all(
            F.regexp_replace(text, _SIGN_BEFORE_AMOUNT, " $2$1"), F.lit(_TOKEN), 0
        ),
        lambda raw_words: let(
            F.transform(raw_words, lambda word: F.lower(word)),
            lambda lower_words: encode(raw_words, lower_words),
        ),
    )


def _token_variants(tokens: Column, lower_words: Column) -> Column:
    def fold_case(token: Column, index: Column) -> Column:
        def encode_name_part(word: Column, offset: Column) -> Column:
            follows_number = (offset == 0) & (
                _token_kind(F.get(tokens, index - 1)) == NUMBER
            )
            return _encode_token(
                word,
                F.when(~word.isin(UNIT_WORDS), WORD)
                .when(follows_number, UNIT)
                .otherwise(UNIT | _WORDLIKE),
            )

        words = F.split(F.replace(lower_words[index], F.lit("-"), F.lit(" ")), " ")
        return F.when(
            _token_kind(token) == NAME, F.transform(words, encode_name_part)
        ).otherwise(F.array(token))

    return F.create_map(
        F.lit(False), tokens, F.lit(True), F.flatten(F.transform(tokens, fold_case))
    )


def _with_contamination(
    docs: DataFrame, benchmark: DataFrame, options: DecontaminationOptions
) -> DataFrame:
    text = field(options.text_col)
    keyed_docs = prefix_with_row_key(docs, options.id_col, text)
    item_windows = materialize(_build_item_windows(benchmark, options))
    tokenized_docs = keyed_docs.select(
        "key", F.explode(tokenize_with_types(text)).alias("folded", "tokens")
    )
    candidates = materialize(
        _find_candidate_windows(tokenized_docs, item_windows, options.window)
    )
    texts = keyed_docs.select("key", text.alias("text"))
    return _join_sparse(
        keyed_docs,
        materialize(
            _findings(_match_windows(candidates, item_windows, options), texts, options)
        ),
        "left",
    )


def _tokenize_variant(text: Column) -> Column:
    return tokenize_with_types(text)[F.col("folded")]


def _join_sparse(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join a materialized lookup table on ``key``.

    If it is too large to broadcast, a Bloom filter keeps unmatched documents out of the shuffle.
    """
    if fits_broadcast(lookup):
        return skew_aware_join(docs, lookup, ["key"], how)
    joined = skew_aware_join(
        _apply_bloom_filter(docs, lookup, F.xxhash64("key")), lookup, ["key"], how
    )
    unmatched = _apply_bloom_filter(docs, lookup, F.xxhash64("key"), "left_anti")
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )


def _build_item_windows(
    benchmark: DataFrame, options: DecontaminationOptions
) -> DataFrame:
    """Build the windows of each item's case-folded variant and, if it has capitals, its original-case variant.

    ``shape`` is the window width, negated if the slot values must also match. Windows whose matches can be extended
    carry the item tokens of their extension range in ``in_reach``.
    """
    text, tokens = F.col("text"), F.col("tokens")
    texts = (
        benchmark.select(quoted(options.item_id_col), quoted(options.item_text_col))
        .toDF("id", "text")
        .distinct()
    )
    variants = texts.withColumn(
        "folded",
        F.explode(F.array_distinct(F.array(F.lit(True), text == F.lower(text)))),
    )
    has_enough_tokens = F.size(tokens) >= options.telling_tokens
    has_words = F.exists(
        tokens, lambda token: _is_plain_word(token) | (_token_kind(token) == NAME)
    )
    alnum_count = F.regexp_count(text, F.lit(r"[\p{L}\p{N}]"))
    item = F.struct(
        "id",
        F.xxhash64(text).alias("spelling"),
        "folded",
        (has_enough_tokens & has_words).alias("template_tells"),
        (has_enough_tokens | (alnum_count >= options.telling_characters)).alias(
            "copy_tells"
        ),
    )
    items = (
        with_column_computed_once(variants, "tokens", _tokenize_variant(text))
        .withColumn("length", F.size(tokens))
        .filter("length > 0")
    )
    windows = items.select(
        item.alias("item"),
        "folded",
        "length",
        F.inline(_probe_windows(tokens, options)),
    )
    width = F.least("length", F.lit(options.window))
    window = [F.col(f"item_window.t{offset}") for offset in range(options.window)]
    needs_exact_match = ~F.col("whole") & (
        _count_plain_words(window) < options.min_words
    )
    hashes = {
        "opening": _first_token_hash(window[0]),
        "template": _template_hash(window),
    }
    return (
        windows.withColumn("shape", F.when(needs_exact_match, -width).otherwise(width))
        .withColumns(hashes)
        .drop("folded")
    )


def _probe_windows(tokens: Column, options: DecontaminationOptions) -> Column:
    """Return an item's windows, each with the token range (``reach``) over which its matches are extended.

    A window with enough plain words is a seed, and extends until the neighboring seed would match on its own. If there
    are no seeds, the window with the most words is added again to represent the ``whole`` item. Single-token items get
    no template.
    """
    width, length = options.window, F.size(tokens)
    starts = F.sequence(F.lit(0), F.greatest(length - width, F.lit(0)))

    def window_at(start: Column) -> list[Column]:
        return [F.get(tokens, start + offset) for offset in range(width)]

    def build_probe(
        start: Column, first: Column, last: Column, whole: bool = False
    ) -> Column:
        extension_tokens = F.transform(
            F.sequence(first, last), lambda position: tokens[position]
        )
        return F.struct(
            start.alias("item_start"),
            _as_struct(window_at(start)).alias("item_window"),
            F.struct(first.alias("first"), last.alias("last")).alias("reach"),
            F.when((last - first >= width) | F.lit(whole), extension_tokens).alias(
                "in_reach"
            ),
            F.lit(whole).alias("whole"),
        )

    def score_window(start: Column) -> Column:
        name_count = sum(flag(_token_kind(token) == NAME) for token in window_at(start))
        return F.struct(
            (_count_plain_words(window_at(start)) * width + name_count).alias("score"),
            start.alias("start"),
        )

    def build_all_probes(seed_starts: Column) -> Column:
        def build_seed_probe(start: Column, index: Column) -> Column:
            first = F.coalesce(F.get(seed_starts, index - 1) + 1, F.lit(0))
            return build_probe(
                start,
                first,
                F.coalesce(F.get(seed_starts, index + 1) + width - 2, length - 1),
            )

        exact_probes = F.transform(
            F.array_except(starts, seed_starts),
            lambda start: build_probe(start, start, start + width - 1),
        )
        best_window = F.filter(
            F.array(F.array_max(F.transform(starts, score_window))),
            lambda _: length > 1,
        )
        whole_item_probe = F.transform(
            best_window,
            lambda best: build_probe(best.start, F.lit(0), length - 1, whole=True),
        )
        return F.concat(
            exact_probes,
            F.when(F.size(seed_starts) == 0, whole_item_probe).otherwise(
                F.transform(seed_starts, build_seed_probe)
            ),
        )

    return let(
        F.filter(
            starts,
            lambda start: _count_plain_words(window_at(start)) >= options.min_words,
        ),
        build_all_probes,
    )


def _find_candidate_windows(
    tokenized_docs: DataFrame, item_windows: DataFrame, width: int
) -> DataFrame:
    """Return ``key, start, window, template`` for the document windows that may match an item.

    Tokens past the end of the text are null. Windows are hashed in place within their chunk, and only the few that pass
    the filters are copied out.
    """

    def build_chunk(start: Column) -> Column:
        return F.struct(
            start.alias("first"),
            F.slice("tokens", start + 1, _STRETCH_TOKENS + width).alias("stretch"),
        )

    chunk_starts = F.sequence(F.lit(0), F.array_size("tokens"), F.lit(_STRETCH_TOKENS))
    chunks = tokenized_docs.select(
        "key", "folded", F.inline(F.transform(chunk_starts, build_chunk))
    )
    window_starts = chunks.select(
        "*",
        F.posexplode(F.slice("stretch", 1, _STRETCH_TOKENS)).alias("place", "token"),
    )
    window = [
        F.col("token"),
        *(F.get("stretch", F.col("place") + offset) for offset in range(1, width)),
    ]
    hashed_windows = _with_shapes(window_starts, item_windows).withColumn(
        "template", _template_hash(window)
    )
    return _apply_bloom_filter(hashed_windows, item_windows, F.col("template")).select(
        "key",
        (F.col("first") + F.col("place")).alias("start"),
        _as_struct(window).alias("window"),
        "template",
    )


def _encode_token(word: Column, kind: Column) -> Column:
    return F.shiftleft(F.xxhash64(word), 3).bitwiseOR(kind)


def _token_kind(token: Column) -> Column:
    return token.bitwiseAND(3)


def _is_wordlike(token: Column, kind: int) -> Column:
    return token.bitwiseAND(_WORDLIKE | 3) == (_WORDLIKE | kind)


def _is_plain_word(token: Column) -> Column:
    return token.bitwiseAND(_WORDLIKE | 3).isin(WORD, UNIT | _WORDLIKE)


def _count_plain_words(tokens: list[Column]) -> Column:
    return sum(flag(_is_plain_word(token)) for token in tokens)


def _normalize_token(token: Column) -> Column:
    """Normalize a token so that it compares equal whether or not a number precedes it."""
    return token.bitwiseOR(_WORDLIKE)


def _is_unchanged(pair: Column) -> Column:
    return _normalize_token(pair.asked) == _normalize_token(pair.found)


def _mask_token(token: Column) -> Column:
    return F.when(_token_kind(token) == WORD, token).otherwise(_token_kind(token))


def _as_struct(window: list[Column]) -> Column:
    return F.struct(*(token.alias(f"t{offset}") for offset, token in enumerate(window)))


def _template_hash(window: list[Column]) -> Column:
    """Hash a window according to its ``shape``. Tokens beyond its width become null, which the hash ignores."""
    shape, tokens = F.col("shape"), enumerate(window)
    parts = [
        F.when(shape > offset, _mask_token(token)).when(-shape > offset, token)
        for offset, token in tokens
    ]
    return F.xxhash64("folded", shape, *parts)


def _first_token_hash(token: Column) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64("folded", _mask_token(token)), 64 - _OPENING_BITS
    )


def _with_shapes(window_starts: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Emit each row once per ``shape`` of the item windows that start with its ``token`` (usually zero or one)."""
    shapes = item_windows.select("opening", "shape").distinct()
    return (
        window_starts.withColumn("opening", _first_token_hash(F.col("token")))
        .join(F.broadcast(shapes), "opening")
        .drop("opening")
    )


def _apply_bloom_filter(
    probe_side: DataFrame,
    build_side: DataFrame,
    key_hash: Column,
    how: str = "left_semi",
) -> DataFrame:
    """Keep rows whose ``key_hash`` is in ``build_side``, plus a few false positives, using a bounded-size broadcast."""
    word_index = F.shiftrightunsigned(key_hash, 64 - _FILTER_WORD_BITS)
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    first, second, third = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = first.bitwiseOR(second).bitwiseOR(third)
    bloom = build_side.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("set_bits")
    )
    return probe_side.join(
        F.broadcast(bloom),
        (word_index == bloom.word) & (mask.bitwiseAND(bloom.set_bits) == mask),
        how,
    )


def _match_windows(
    candidates: DataFrame, item_windows: DataFrame, options: DecontaminationOptions
) -> DataFrame:
    """Join document and item windows on template, skipping document-item pairs that share only boilerplate."""
    flagged_windows = materialize(
        _with_boilerplate_flag(
            item_windows.join(candidates.groupBy("template").count(), "template"),
            options,
        )
    )
    prefix_matches = materialize(
        skew_aware_join(
            candidates, flagged_windows.filter("NOT stock"), ["template"], "inner"
        )
    )
    boilerplate_probes = materialize(
        skew_aware_join(
            prefix_matches.select("key", "item").distinct(),
            flagged_windows.filter("stock"),
            ["item"],
            "inner",
        )
    )
    return prefix_matches.unionByName(
        skew_aware_join(candidates, boilerplate_probes, ["key", "template"], "inner")
    )


def _with_boilerplate_flag(
    window_counts: DataFrame, options: DecontaminationOptions
) -> DataFrame:
    """Flag each item's most frequent windows as ``stock`` while their cumulative coverage is below the threshold."""

    def expand_range(token_range: Column) -> Column:
        return F.sequence(
            token_range["first"],
            F.least(token_range["last"], token_range["first"] + options.min_tokens),
        )

    # Each token window starts at a different position, so a larger frame would not change the result.
    by_count = Window.partitionBy("item").orderBy(
        F.desc("count"), "item_start", "whole"
    )
    token_ranges = F.collect_list("reach").over(
        by_count.rowsBetween(-options.min_tokens, 0)
    )
    covered_positions = F.array_distinct(
        F.flatten(F.transform("reaches", expand_range))
    )
    is_boilerplate = F.size(covered_positions) < F.least(
        "length", F.lit(options.min_tokens)
    )
    return (
        window_counts.withColumn("reaches", token_ranges)
        .withColumn("stock", is_boilerplate)
        .drop("reaches", "count")
    )


def _token_pair(position: Column, item_token: Column, doc_token: Column) -> Column:
    return F.struct(
        position.alias("position"), item_token.alias("asked"), doc_token.alias("found")
    )


def _extend_matches(matches: DataFrame, texts: DataFrame) -> DataFrame:
    """Extend each match within its ``reach`` up to the nearest template mismatches and return the token ``pairs``.

    Only documents with an extendable match are tokenized again.
    """
    match = F.struct(
        "item", "length", "shift", "item_start", "reach", "in_reach", "whole"
    )
    by_variant = matches.filter("in_reach IS NOT NULL").groupBy("key", "item.folded")
    extendable = materialize(by_variant.agg(F.collect_set(match).alias("matches")))

    def with_pairs(match: Column, tokens: Column) -> Column:
        def build_pair(item_token: Column, offset: Column) -> Column:
            position = match.reach["first"] + offset
            return _token_pair(
                position, item_token, F.get(tokens, position + match.shift)
            )

        return match.withField("pairs", F.transform(match.in_reach, build_pair))

    def needs_exact_match(pair: Column) -> Column:
        return _is_wordlike(pair.asked, NAME) | (
            (_token_kind(pair.asked) == NAME) & F.col("wordless")
        )

    matches_with_pairs = let(
        _tokenize_variant(F.col("text")),
        lambda tokens: F.transform("matches", lambda m: with_pairs(m, tokens)),
    )
    paired = _join_sparse(texts, extendable, "inner").select(
        "key", F.inline(matches_with_pairs)
    )
    mismatches = F.filter(
        "pairs",
        lambda pair: ~_mask_token(pair.asked).eqNullSafe(_mask_token(pair.found)),
    ).position
    bounded = paired.withColumns(
        {
            "before": F.coalesce(
                F.array_max(
                    F.filter(mismatches, lambda pos: pos < F.col("item_start"))
                ),
                F.lit(-1),
            ),
            "after": F.coalesce(
                F.array_min(
                    F.filter(mismatches, lambda pos: pos >= F.col("item_start"))
                ),
                "length",
            ),
            "wordless": ~F.exists("in_reach", _is_plain_word),
        }
    )
    matching_pairs = F.filter(
        "pairs",
        lambda pair: (pair.position > F.col("before"))
        & (pair.position < F.col("after")),
    )
    is_full_match = F.size(
        F.filter("pairs", lambda pair: _is_unchanged(pair) | ~needs_exact_match(pair))
    ) == F.col("length")
    return bounded.withColumn("pairs", matching_pairs).filter(
        ~F.col("whole") | is_full_match
    )


def _build_alignments(
    matches: DataFrame, texts: DataFrame, window_size: int
) -> DataFrame:
    """Collect the matched positions (``places``) and ``slots`` for each occurrence of an item in a document.

    If the slots are inconsistent, drop the extensions and any window in which a unit without a number changed.
    If they are still inconsistent, fall back to the windows that match exactly.
    """
    alignment_keys = ["key", "item", "length", "shift"]
    with_shift = matches.withColumn("shift", F.col("start") - F.col("item_start"))
    pairs = [
        _token_pair(
            F.col("item_start") + offset,
            F.col(f"item_window.t{offset}"),
            F.col(f"window.t{offset}"),
        )
        for offset in range(window_size)
    ]
    paired = with_shift.withColumn(
        "pairs", F.filter(F.array(*pairs), lambda pair: pair.asked.isNotNull())
    )
    windows = paired.filter("NOT whole").select(
        *alignment_keys,
        "pairs",
        F.forall(
            "pairs", lambda pair: _is_unchanged(pair) | ~_is_wordlike(pair.asked, UNIT)
        ).alias("firm"),
        F.forall("pairs", _is_unchanged).alias("verbatim"),
    )
    extended = windows.unionByName(
        _extend_matches(with_shift, texts).select(*alignment_keys, "pairs"),
        allowMissingColumns=True,
    )
    tokens = _assign_occurrences(
        extended.select(*alignment_keys, "firm", "verbatim", F.inline("pairs")),
        window_size,
    )
    position_pair = F.struct(
        F.col("position").alias("in_item"),
        (F.col("position") + F.col("shift")).alias("in_document"),
    )
    values = [_normalize_token(F.col(side)).alias(side) for side in ("asked", "found")]
    slot = F.when(_token_kind(F.col("asked")) != WORD, F.struct(*values))
    # An unchanged unit without a number may be an ordinary word, as in "each day", so it does not bind a slot.
    binds_slot = ~_is_wordlike(F.col("asked"), UNIT) | ~_is_unchanged(
        F.struct("asked", "found")
    )
    tiers = [
        F.struct(
            F.collect_set(F.when(in_tier, position_pair)).alias("places"),
            F.collect_set(F.when(in_tier & binds_slot, slot)).alias("slots"),
        )
        for in_tier in (F.lit(True), F.col("firm"), F.col("verbatim"))
    ]
    aligned = tokens.groupBy("key", "item", "length", "occurrence").agg(
        F.array(*tiers).alias("tiers")
    )
    best_tier = F.filter("tiers", lambda tier: _is_consistent(tier.slots))[0]
    return aligned.select("key", "item", "length", best_tier.alias("alignment"))


def _assign_occurrences(tokens: DataFrame, max_gap: int) -> DataFrame:
    """Group shifts at most ``max_gap`` tokens apart into one ``occurrence`` to allow for insertions and deletions.

    Where they overlap, as when an item repeats its own pattern, keep the shift with the most matches.
    """
    by_shift = Window.partitionBy("key", "item").orderBy("shift")
    is_new_occurrence = F.col("shift") - F.lag("shift").over(by_shift) > max_gap
    support = F.struct(
        F.count("*").over(Window.partitionBy("key", "item", "shift")), "shift"
    )
    with_support = tokens.repartition("key").withColumns(
        {"apart": is_new_occurrence, "support": support}
    )
    with_occurrence = with_support.withColumn(
        "occurrence", F.count_if("apart").over(by_shift)
    )
    max_support = F.max("support").over(
        Window.partitionBy("key", "item", "occurrence", "position")
    )
    return with_occurrence.withColumn("strongest", max_support).filter(
        "support = strongest"
    )


def _is_consistent(slots: Column) -> Column:
    names = F.filter(slots, lambda slot: _token_kind(slot.asked) == NAME)
    return (_distinct_count(slots.asked) == F.size(slots)) & (
        _distinct_count(names.found) == F.size(names)
    )


def _is_reparameterised(alignment: Column) -> Column:
    return F.exists(alignment.slots, lambda slot: slot.asked != slot.found)


def _distinct_count(values: Column) -> Column:
    return F.size(F.array_distinct(values))


def _merge_alignments(alignments: Column) -> Column:
    return F.struct(
        *(
            F.array_distinct(F.flatten(alignments[name])).alias(name)
            for name in ("places", "slots")
        )
    )


def _findings(
    matches: DataFrame, texts: DataFrame, options: DecontaminationOptions
) -> DataFrame:
    """Return one row per document that contains an item, combining occurrences if their slots are consistent."""

    def score_alignment(alignment: Column) -> Column:
        coverage = F.least(
            _distinct_count(alignment.places.in_item),
            _distinct_count(alignment.places.in_document),
        )
        meets_threshold = coverage >= F.least("length", F.lit(options.min_tokens))
        has_changed_slots = _is_reparameterised(alignment)
        return F.struct(
            (meets_threshold & _is_consistent(alignment.slots)).alias("found"),
            F.when(has_changed_slots, F.col("item.template_tells"))
            .otherwise(F.col("item.copy_tells"))
            .alias("tells"),
            coverage.alias("covered"),
            (~has_changed_slots).alias("unchanged"),
        )

    aligned = _build_alignments(matches, texts, options.window)
    alignments = F.col("alignments")
    per_variant = aligned.groupBy("key", "item", "length").agg(
        F.collect_list("alignment").alias("alignments")
    )
    exact_alignments = F.filter(
        alignments, lambda alignment: ~_is_reparameterised(alignment)
    )
    scores = F.transform(
        F.concat(
            alignments,
            F.array(_merge_alignments(alignments), _merge_alignments(exact_alignments)),
        ),
        score_alignment,
    )
    hits = per_variant.select(
        "key", "item.id", F.explode(scores).alias("rating")
    ).filter("rating.found")
    best_per_item = (
        hits.groupBy("key", "id")
        .agg(F.max("rating").alias("best"))
        .select("key", "id", "best.*")
    )
    return best_per_item.groupBy("key").agg(
        F.expr("sort_array(collect_set(id) FILTER (WHERE tells)) AS item_ids"),
        F.expr("max(covered) FILTER (WHERE tells) AS matched_tokens"),
        F.expr("bool_or(tells AND NOT unchanged) AS reparameterised"),
        F.expr("sort_array(collect_set(id) FILTER (WHERE NOT tells)) AS weak_item_ids"),
    )
