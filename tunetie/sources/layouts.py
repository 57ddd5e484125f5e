"""Column layouts of the delimited catalog and asset files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass


class LayoutError(ValueError):
    """A layout is invalid, or a required column is missing or duplicated in a header."""


@dataclass(frozen=True)
class Layout:
    """The separator and required columns of a delimited file with a header.

    `columns` maps exact header names to output names; each must occur once, in any order.
    `first_column` is the output name of the first field, regardless of its header name.
    `last_field` is the 1-based position of the last field searched for `columns`.
    """

    separator: str
    columns: Mapping[str, str]
    first_column: str | None = None
    last_field: int | None = None

    def __post_init__(self) -> None:
        if len(self.separator) != 1 or self.separator in '"\r\n':
            raise LayoutError(f"{self.separator!r} cannot be a separator")

    @property
    def leading_columns(self) -> list[str]:
        """The output columns that are resolved by position instead of by name."""
        return [self.first_column] if self.first_column else []

    def locate(self, header: Sequence[str]) -> dict[str, int]:
        """Return the index of each output column in `header`."""
        offset = len(self.leading_columns)
        candidates = list(header[offset : self.last_field])
        invalid_columns = [
            source for source in self.columns if candidates.count(source) != 1
        ]
        if invalid_columns:
            raise LayoutError(
                f"required columns {invalid_columns} must each occur once, but the header split at"
                f" {self.separator!r} is {list(header)}"
            )
        indices = {
            name: offset + candidates.index(source)
            for source, name in self.columns.items()
        }
        return dict.fromkeys(self.leading_columns, 0) | indices


# Header names and separators used by the publisher's catalogs and the platform's export.
SONG_CATALOG_LAYOUT = Layout(
    ",",
    {"Title": "title", "COMPOSER": "composer", "ISWC": "iswc"},
    first_column="song_id",
    last_field=4,
)
CUSTOM_CATALOG_LAYOUT = Layout(
    ",", {"Custom ID": "custom_id", "Title": "title", "COMPOSER": "composer"}
)
ASSET_LAYOUT = Layout(
    ":", {"asset_id": "asset_id", "title": "title", "writers": "writers"}
)
LABELLED_ASSET_LAYOUT = Layout(":", ASSET_LAYOUT.columns, first_column="row_label")
