"""Parse the platforms, genres, stores and age ratings that snapshots store as JSON strings."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from launchboard.functions import ColumnOrName
from launchboard.functions.json_values import parse_json_as
from launchboard.functions.text import empty_as_null

UNKNOWN_PLATFORM = "Unknown"
NAME_SEPARATOR = ", "

# Ids are read as strings because the service sometimes quotes them.
_TAG_SCHEMA = "struct<id: string, name: string, slug: string>"
_NAME_ONLY_SCHEMA = "struct<name: string>"

# Regex fast path: nearly every list has complete tags, sorted keys (as written at ingestion) and no
# escapes. Matching that format and extracting the names takes just over half the time of JSON
# parsing, which is the largest cost in most queries. Other input falls back to the JSON parser.
_SIMPLE_STRING_PATTERN = r'"[^"\\\x00-\x1f]*"'
_SIMPLE_TAG_PATTERN = rf'\{{"id": ?[1-9]\d{{0,18}}, ?"name": ?{_SIMPLE_STRING_PATTERN}, ?"slug": ?{_SIMPLE_STRING_PATTERN}\}}'
_SIMPLE_NAME_PATTERN = '"name": ?"([^"]*)"'


@dataclass(frozen=True)
class TagList:
    """A snapshot column containing a JSON array of tags. Null or non-array input has no tags.

    If ``wrapped`` is true, each element nests its tag under the key given by ``kind``, alongside
    any ``details`` fields.
    """

    kind: str
    column: str
    wrapped: bool
    details: tuple[str, ...] = ()

    def elements(self) -> Column:
        """Parse the array, preserving null and duplicate elements."""
        return self._read(self.column, _TAG_SCHEMA, self.details)

    def tag_of(self, element: Column) -> Column:
        """Extract the ``id``, ``name`` and ``slug`` struct from an element or array of elements."""
        return element[self.kind] if self.wrapped else element

    def names(self, parent_column: str | None = None) -> Column:
        """Return the distinct non-empty names, untrimmed and sorted by code point. Never null.

        If ``parent_column`` is given, the JSON is read from a field of that struct column.
        """
        column_path = f"{parent_column}.{self.column}" if parent_column else self.column
        regex_names = F.regexp_extract_all(column_path, F.lit(_SIMPLE_NAME_PATTERN))
        parsed_names = self.tag_of(self._read(column_path, _NAME_ONLY_SCHEMA, ()))[
            "name"
        ]
        raw_names = F.when(
            F.rlike(column_path, F.lit(self._plain_list())), regex_names
        ).otherwise(parsed_names)
        distinct_names = F.array_except(raw_names, F.array(F.lit(""), F.lit(None)))
        return F.coalesce(F.sort_array(distinct_names), F.array())

    def _plain_list(self) -> str:
        details_pattern = "".join(
            f'(?:, ?"{name}": ?(?:{_SIMPLE_STRING_PATTERN}|null))?'
            for name in self.details
        )
        element_pattern = (
            rf'\{{"{self.kind}": ?{_SIMPLE_TAG_PATTERN}{details_pattern}\}}'
            if self.wrapped
            else _SIMPLE_TAG_PATTERN
        )
        return rf"\A\[(?:{element_pattern}(?:, ?{element_pattern})*+)?\]\z"

    def _read(
        self, column_path: str, tag_schema: str, detail_fields: tuple[str, ...]
    ) -> Column:
        fields = ", ".join(
            [
                f"{self.kind}: {tag_schema}",
                *(f"{name}: string" for name in detail_fields),
            ]
        )
        element_schema = f"struct<{fields}>" if self.wrapped else tag_schema
        return parse_json_as(column_path, f"array<{element_schema}>")


PLATFORMS = TagList(
    "platform", "platforms_json", wrapped=True, details=("released_at",)
)
GENRES = TagList("genre", "genres_json", wrapped=False)
STORES = TagList("store", "stores_json", wrapped=True)
TAG_LISTS = (PLATFORMS, GENRES, STORES)
TAG_LIST_COLUMNS = tuple(tag_list.column for tag_list in TAG_LISTS)


def age_rating() -> Column:
    """Parse the age rating's ``id``, ``name`` and ``slug``; null if it is not a JSON object."""
    return parse_json_as("esrb_rating_json", _TAG_SCHEMA)


def join_names(names: ColumnOrName) -> Column:
    """Join names into a comma-separated string; null if there are none."""
    return empty_as_null(F.array_join(names, NAME_SEPARATOR))


def primary_platform(platform_names: ColumnOrName) -> Column:
    """Return the first of the sorted platform names, or ``Unknown`` if there are none."""
    return F.coalesce(F.get(platform_names, 0), F.lit(UNKNOWN_PLATFORM))


def qualified_names(*tag_lists: TagList) -> Column:
    """Concatenate the names from several tag lists into one array of ``kind:name`` strings."""

    def prefix_names(tag_list: TagList) -> Column:
        return F.transform(
            tag_list.names(), lambda name: F.concat(F.lit(f"{tag_list.kind}:"), name)
        )

    return F.concat(*(prefix_names(tag_list) for tag_list in tag_lists))
