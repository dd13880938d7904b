"""Extract the main text of web pages using wrapper induction per host and layout.

1. Pages are reduced to outlines, deduplicated, and grouped into layouts by structure.
2. A few seed pages of each layout are aligned by simple tree matching and merged into a skeleton.
3. All pages are aligned with their layout's skeleton, and Spark counts every text they contain.
   Text that nearly every page repeats under the same label path is template; the rest is variable.
4. Each page's variable text is extracted from the region that holds the most across its layout.

Ads and comments are also variable. They are distinguished from the article by their markup or by
being outside that region. A host with a single page has no constant text, so extraction relies on
that page alone.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odoflow.llm.corpus import read_corpus, url_host
from odoflow.llm.dom import Page
from odoflow.llm.wrappers import Outline, Template, Wrapper, induce_skeleton, layout_key
from odoflow.operators.lookup import lookup_join
from odoflow.operators.ranking import top_n_per_key
from odoflow.sources.scratch import materialize_and_clean_up, materialize

_SLOTS_DDL = "array<struct<label: string, parent: int, texts: array<long>>>"
_SLOTS_ARROW_TYPE = pa.list_(
    pa.struct(
        {"label": pa.string(), "parent": pa.int32(), "texts": pa.list_(pa.int64())}
    )
)
_LAYOUT_KEYS = ("host", "layout")
_OUTLINE_SCHEMA = pa.schema(
    {"host": pa.string(), "layout": pa.int64(), "outline": pa.string()}
)
_OCCURRENCE_COLUMNS = (
    "layout",
    "layout_pages",
    "slot",
    "path",
    "key",
    "n_pages",
    "prose",
)
_OCCURRENCE_SCHEMA = pa.schema(
    {"host": pa.string(), **dict.fromkeys(_OCCURRENCE_COLUMNS, pa.int64())}
)
_WRAPPER_FIELDS = ("slots", "profile", "template")
_WRAPPER_CACHE_SIZE = 256
_OCCURRENCE_BUFFER_SIZE = 50_000


def induce_wrappers(
    pages: DataFrame,
    seed_pages: int = 6,
    constant_share: float = 0.8,
    min_pages: int = 3,
) -> DataFrame:
    """Induce and materialize a wrapper per `host` and `layout` from `url` and `html` columns.

    Pages with the same tree and texts are deduplicated. `seed_pages` limits how many pages are
    merged in one task; text counts still cover every page. A text is constant if it appears under
    the same label path on at least `min_pages` pages and on at least `constant_share` of the pages
    in its layout, or in all of the host's layouts that use that path.
    """

    def build_wrappers() -> DataFrame:
        rows = _with_hosts(pages).filter((F.col("host") != "") & (F.col("html") != ""))
        outlines = rows.select("host", "html").mapInArrow(
            _encode_outlines, "host string, layout long, outline string"
        )
        outlines = materialize(outlines.distinct(), "outlines", compression="zstd")
        skeletons = materialize(_induce_skeletons(outlines, seed_pages), "skeletons")
        occurrences = lookup_join(outlines, skeletons, *_LAYOUT_KEYS).mapInArrow(
            _count_text_occurrences,
            ", ".join(
                ["host string", *(f"{name} long" for name in _OCCURRENCE_COLUMNS)]
            ),
        )
        occurrences = materialize(occurrences, "sightings", compression="zstd")
        flagged = _flag_constant_texts(occurrences, constant_share, min_pages)
        return _assemble_wrappers(flagged, skeletons, min_pages)

    return materialize_and_clean_up(build_wrappers, "wrappers")


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return `page_id`, `url` and the main `text` per row, inducing wrappers if none are given.

    Blocks are joined with a space in document order, without truncation. Null html produces empty
    text. A page with an unknown layout falls back to the wrapper of its host's most common layout,
    and a page with no host or wrapper is processed on its own. Duplicate rows are preserved, other
    columns are ignored, and empty input returns no rows. If regions tie, the first is selected.
    """
    rows = _with_hosts(pages, "page_id").withColumn(
        "layout", F.arrow_udf(_compute_layout_keys, "long")("html")
    )
    if wrappers is None:
        rows = lookup_join(rows, induce_wrappers(pages), *_LAYOUT_KEYS, how="left")
        fields = _WRAPPER_FIELDS
    else:
        fallbacks = materialize(
            wrappers.groupBy("host").agg(_most_common_layout(*_WRAPPER_FIELDS)),
            "common",
        )
        rows = lookup_join(
            lookup_join(rows, wrappers, *_LAYOUT_KEYS, how="left"),
            fallbacks,
            "host",
            how="left",
        )
        fields = [F.coalesce(field, f"common.{field}") for field in _WRAPPER_FIELDS]
    main_text = F.arrow_udf(_extract_batch_texts, "string")(
        "html", *_LAYOUT_KEYS, *fields
    )
    return rows.select("page_id", "url", main_text.alias("text"))


def _induce_skeletons(outlines: DataFrame, seed_pages: int) -> DataFrame:
    hashed = outlines.withColumn("draw", F.xxhash64("outline"))
    seeds = top_n_per_key(hashed, _LAYOUT_KEYS, ["draw"], seed_pages, "place").groupBy(
        *_LAYOUT_KEYS
    )
    skeletons = seeds.applyInArrow(
        _induce_layout_skeleton, f"host string, layout long, slots {_SLOTS_DDL}"
    )
    page_counts = outlines.groupBy(*_LAYOUT_KEYS).agg(
        F.count("*").alias("layout_pages")
    )
    return skeletons.join(page_counts, list(_LAYOUT_KEYS))


def _flag_constant_texts(
    occurrences: DataFrame, min_share: float, min_pages: int
) -> DataFrame:
    """Flag texts that are `constant` within their layout or across all layouts using their path.

    Cross-layout constants are also flagged `shared` if enough pages of other layouts contain them.
    """

    def find_frequent_texts(*keys: str) -> DataFrame:
        totals = occurrences.groupBy("key", *keys).agg(F.sum("n_pages").alias("total"))
        return totals.filter(F.col("total") >= min_pages)

    layout_constants = find_frequent_texts(*_LAYOUT_KEYS, "layout_pages").filter(
        F.col("total") >= F.col("layout_pages") * min_share
    )
    layout_constants = materialize(
        layout_constants.select("key", *_LAYOUT_KEYS, F.lit(True).alias("own")),
        "constants",
    )

    # Count all pages of each layout that uses a path. Otherwise a quotation would be flagged as
    # constant wherever few articles contain one.
    layout_paths = occurrences.select(*_LAYOUT_KEYS, "layout_pages", "path").distinct()
    paths = layout_paths.groupBy("host", "path").agg(
        F.sum("layout_pages").alias("path_pages")
    )
    host_constants = lookup_join(
        find_frequent_texts("host", "path"), materialize(paths, "paths"), "host", "path"
    )
    host_constants = host_constants.filter(
        F.col("total") >= F.col("path_pages") * min_share
    )
    host_constants = materialize(
        host_constants.select("key", "host", "total"), "constants"
    )

    joined = lookup_join(
        occurrences, layout_constants, "key", *_LAYOUT_KEYS, how="left"
    )
    return lookup_join(joined, host_constants, "key", "host", how="left").withColumns(
        {
            "constant": F.col("own").isNotNull() | F.col("total").isNotNull(),
            "shared": F.col("total") - F.col("layout_pages") >= min_pages,
        }
    )


def _assemble_wrappers(
    flagged: DataFrame, skeletons: DataFrame, min_pages: int
) -> DataFrame:
    """Build one wrapper row per layout.

    A layout with fewer than `min_pages` pages uses the slots and region weights of its host's most
    common layout.
    """
    flags = {"constants": F.col("constant"), "shared": F.col("shared")}
    variable_chars = F.when(F.col("constant"), 0).otherwise(F.col("prose"))
    slots = flagged.groupBy(*_LAYOUT_KEYS, "layout_pages", "slot").agg(
        *(
            F.collect_set(F.when(flag, F.col("key"))).alias(name)
            for name, flag in flags.items()
        ),
        F.sum(variable_chars).alias("n_chars"),
    )
    chars_per_page = (F.col("n_chars") / F.col("layout_pages")).alias("prose")
    layouts = slots.groupBy(*_LAYOUT_KEYS).agg(
        *(
            F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
            for name in flags
        ),
        F.collect_list(F.struct("slot", chars_per_page)).alias("profile"),
        F.sum("n_chars").alias("n_chars"),
    )
    layouts = materialize(layouts.join(skeletons, list(_LAYOUT_KEYS)), "layouts")
    host_chars_per_page = (F.sum("n_chars") / F.sum("layout_pages")).alias("host_prose")
    hosts = layouts.groupBy("host").agg(
        host_chars_per_page, _most_common_layout("slots", "profile")
    )
    rows = lookup_join(
        layouts.withColumn("layout_prose", chars_per_page),
        materialize(hosts, "hosts"),
        "host",
    )
    is_rare_layout = F.col("layout_pages") < min_pages
    regions = F.when(is_rare_layout, F.col("common")).otherwise(
        F.struct("slots", "profile")
    )
    return rows.select(
        *_LAYOUT_KEYS,
        "layout_pages",
        *(regions[field].alias(field) for field in ("slots", "profile")),
        F.struct(*Template._fields).alias("template"),
    )


def _most_common_layout(*fields: str) -> Column:
    return F.max_by(F.struct(*fields), F.struct("layout_pages", "layout")).alias(
        "common"
    )


def _with_hosts(pages: DataFrame, *columns: str) -> DataFrame:
    url = F.col("url").cast("string")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    return pages.select(*columns, url, url_host(url).alias("host"), html.alias("html"))


def _parse_html(html: pa.Scalar) -> Page:
    return Page(str(html.as_buffer(), errors="replace"))


def _compute_layout_keys(htmls: pa.Array) -> pa.Array:
    return pa.array([layout_key(_parse_html(html)) for html in htmls], pa.int64())


def _encode_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = zip(batch["host"].to_pylist(), map(_parse_html, batch["html"]))
        rows = [(host, layout_key(page), Outline.encode(page)) for host, page in pages]
        yield pa.record_batch(list(zip(*rows)), _OUTLINE_SCHEMA)


def _induce_layout_skeleton(seeds: pa.Table) -> pa.Table:
    slots = induce_skeleton(
        [*map(Outline, seeds.sort_by("place")["outline"].to_pylist())]
    )
    return seeds.select(_LAYOUT_KEYS)[:1].append_column(
        "slots", pa.array([slots], _SLOTS_ARROW_TYPE)
    )


def _iter_wrappers(
    hosts: pa.Array, layouts: pa.Array, *fields: pa.Array
) -> Iterator[Wrapper]:
    """Yield each row's wrapper, cached by host and layout. The cache is cleared when full."""
    cache = {}
    for row, layout in enumerate(zip(hosts.to_pylist(), layouts.to_pylist())):
        if layout not in cache:
            if len(cache) >= _WRAPPER_CACHE_SIZE:
                cache.clear()
            cache[layout] = Wrapper(*(field[row].as_py() for field in fields))
        yield cache[layout]


def _count_text_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        page_counts, char_counts = Counter(), Counter()
        layouts = zip(
            *(batch[name].to_pylist() for name in (*_LAYOUT_KEYS, "layout_pages"))
        )
        wrappers = _iter_wrappers(batch["host"], batch["layout"], batch["slots"])
        for layout, wrapper, outline in zip(layouts, wrappers, batch["outline"]):
            seen_keys = set()
            for (slot, path, key), n_chars in wrapper.observe(
                Outline(outline.as_py())
            ).items():
                page_counts[*layout, slot, path, key] += key not in seen_keys
                char_counts[*layout, slot, path, key] += n_chars
                seen_keys.add(key)
            if len(char_counts) >= _OCCURRENCE_BUFFER_SIZE:
                yield _flush_occurrences(page_counts, char_counts)
        if char_counts:
            yield _flush_occurrences(page_counts, char_counts)


def _flush_occurrences(page_counts: Counter, char_counts: Counter) -> pa.RecordBatch:
    rows = [
        (*group_key, n, char_counts[group_key]) for group_key, n in page_counts.items()
    ]
    page_counts.clear()
    char_counts.clear()
    return pa.record_batch(list(zip(*rows)), _OCCURRENCE_SCHEMA)


def _extract_batch_texts(htmls: pa.Array, *wrapper_columns: pa.Array) -> pa.Array:
    pages = zip(_iter_wrappers(*wrapper_columns), map(_parse_html, htmls))
    return pa.array([wrapper.main_text(page) for wrapper, page in pages], pa.string())


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
