from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StructType

from pricegap.functions._util import as_col

# The three marketplace keys of a price quote.
MARKETS = ("cardmarket_price", "tcgplayer_price", "ebay_price")


def first_quote(arr) -> Column:
    """First element of a quote list; NULL for a NULL or empty list. Later quotes never count."""
    return F.get(as_col(arr), 0)


def quote_field(quote, key: str, quote_type: DataType | None = None) -> Column:
    """Price text of one marketplace in a quote.

    A quote is either a ``map<string,string>`` (records parsed from JSON) or a struct (records
    stored with a fixed schema). A key the quote does not carry gives NULL, not an error.
    """
    quote = as_col(quote)
    if isinstance(quote_type, StructType):
        if key in quote_type.fieldNames():
            return quote.getField(key).cast("string")
        return F.lit(None).cast("string")
    if quote_type is None or isinstance(quote_type, MapType):
        return F.try_element_at(quote, F.lit(key))
    raise TypeError(f"a quote must be a map or a struct, not {quote_type.simpleString()}")
