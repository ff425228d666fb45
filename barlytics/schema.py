"""Schemas of the tables that the library reads and writes."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from barlytics.errors import MissingColumnsError

# Maps CSV headers to bar table column names.
BAR_HEADERS = {
    "ISIN": "isin",
    "Mnemonic": "mnemonic",
    "Date": "bar_date",
    "Time": "bar_time",
    "StartPrice": "startprice",
    "EndPrice": "endprice",
    "MinPrice": "minprice",
    "MaxPrice": "maxprice",
    "TradedVolume": "tradedvolume",
}
BAR_COLUMNS = tuple(BAR_HEADERS.values())
PRICE_COLUMNS = ("startprice", "endprice", "minprice", "maxprice")

REPORT_TYPES = {
    "datetime": "timestamp_ntz",
    "isin": "string",
    "opening_price_eur": "double",
    "closing_price_eur": "double",
    "minimum_price_eur": "double",
    "maximum_price_eur": "double",
    "daily_traded_volume": "bigint",
    "startprice_eur": "double",
    "endprice_eur": "double",
    "desviacion_estandar": "double",
    "endprice_mxn": "double",
}
REPORT_COLUMNS = tuple(REPORT_TYPES)
REPORT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in REPORT_TYPES.items()
)

# Unique key of a report row, and the sort order used to assign row numbers.
REPORT_KEY = ("isin", "datetime")


def require_columns(
    df: DataFrame, required_columns: Iterable[str], dataset_name: str
) -> None:
    """Raise ``MissingColumnsError`` listing any ``required_columns`` missing from ``df``, ignoring case."""
    existing_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name for name in required_columns if name.lower() not in existing_columns
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"Missing from {dataset_name}: {', '.join(missing_columns)}"
        )
