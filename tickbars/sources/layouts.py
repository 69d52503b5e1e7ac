"""Layouts of provider API responses."""

from dataclasses import dataclass, replace

from tickbars.operators.series import register_pickle_by_value
from tickbars.schemas import RAW_PRICE_COLUMNS, TICK_FIELDS

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class Layout:
    """The envelope key and field names that a provider uses for its records.

    If the layout has no `symbol` field, records take the requested symbol.
    """

    envelope_key: str = "data"
    symbol: str | None = "symbol"
    timestamp: str = "timestamp"
    prices: tuple[str, str, str, str] = RAW_PRICE_COLUMNS
    volume: str = "volume"
    epoch_units_per_second: int = 1
    iso_times: bool = True

    @property
    def keys(self) -> dict[str, str | None]:
        """Mapping from each tick field to the provider's JSON key."""
        return dict(
            zip(
                TICK_FIELDS,
                (self.symbol, self.timestamp, *self.prices, self.volume),
                strict=True,
            )
        )

    @property
    def has_common_fields(self) -> bool:
        """Whether this matches the standard layout apart from the envelope key, so records can land unchanged."""
        return self == replace(Layout(), envelope_key=self.envelope_key)


STANDARD_LAYOUT = Layout()
COMPACT_LAYOUT = Layout(
    "results", None, "t", ("o", "h", "l", "c"), "v", 1000, iso_times=False
)
