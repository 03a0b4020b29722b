"""Column expressions for parsing URLs and extracting the aliases that a page declares."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendloom.llm.columns import ascii_lower, evaluate_once

# Host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Comments and scripts are matched too, so that tags inside them are skipped.
_HEAD_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+))"
)
_ATTRIBUTE_PATTERN_TEMPLATE = (
    r"""(?is)\s{}\s*=\s*["']?((?<=")[^"]*|(?<=')[^']*|[^\s"']*)"""
)
_REFRESH_TARGET_PATTERN = r"""(?is)^\s*[\d.]*\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url.cast("string"), F.lit("")), _URL_PARTS_PATTERN, group_index
    )


def extract_host(url: Column) -> Column:
    """Extract the host with ASCII letters lowercased, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Strip the scheme and fragment, which do not distinguish pages; null if there is no host."""
    host = extract_host(url)
    return F.when(
        host != "",
        F.concat(F.lit("://"), host, extract_path(url), _extract_url_part(url, 3)),
    )


def parent_domains(host: Column) -> Column:
    """Return the host and all its parent domains, e.g. ``a.b.c``, ``b.c`` and ``c``."""

    def build_suffixes(labels: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(labels))
        return F.transform(
            starts, lambda n: F.concat_ws(".", F.slice(labels, n, F.size(labels)))
        )

    return evaluate_once(F.split(host, r"\."), build_suffixes)


def extract_aliases(html: Column) -> Column:
    """Extract the unresolved target URLs of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        def get_attribute(name: str) -> Column:
            return F.regexp_extract(tag, _ATTRIBUTE_PATTERN_TEMPLATE.format(name), 1)

        is_canonical = tag.ilike("link%") & get_attribute("rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = tag.ilike("meta%") & get_attribute("http-equiv").ilike("refresh")
        raw_target = F.when(is_canonical, get_attribute("href")).when(
            is_refresh,
            F.regexp_extract(get_attribute("content"), _REFRESH_TARGET_PATTERN, 1),
        )
        return F.trim(F.replace(raw_target, F.lit("&amp;"), F.lit("&")))

    tags = F.array_remove(
        F.regexp_extract_all(html.cast("string"), F.lit(_HEAD_TAG_PATTERN), 1), ""
    )
    return F.filter(F.transform(tags, extract_target), lambda target: target != "")


def resolve_url(reference: Column, base: Column) -> Column:
    """Resolve ``reference`` to an absolute URL against the ``base`` URL."""
    path, query_and_fragment = (
        F.regexp_extract(reference, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = F.concat(
        F.regexp_extract(extract_path(base), r"(?s)^(.*)/", 1), F.lit("/")
    )
    absolute_path = (
        F.when(path == "", extract_path(base))
        .when(path.startswith("/"), path)
        .otherwise(F.concat(base_dir, path))
    )
    return (
        F.when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), F.concat(F.lit(":"), reference))
        .when(reference.startswith("#"), base)
        .otherwise(
            F.concat(
                F.lit("://"),
                extract_host(base),
                _remove_dot_segments(absolute_path),
                query_and_fragment,
            )
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments in an absolute path."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "/.", acc)
            .when(segment == "/..", F.regexp_extract(acc, r"(?s)^(.*)/", 1))
            .otherwise(F.concat(acc, segment))
        )

    terminated_path = F.regexp_replace(path, r"/(\.\.?)\z", "/$1/")
    return F.aggregate(
        F.regexp_extract_all(terminated_path, F.lit("/[^/]*"), 0),
        F.lit(""),
        apply_segment,
    )
