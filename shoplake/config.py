"""Fixed values that define results: zones, word lists and token lists."""

# Local business time of the shop; stored timestamps are wall-clock times here.
LOCAL_ZONE = "Asia/Bangkok"

# Text values the raw CSV reader treats as missing (the pandas defaults the
# catalogue export relies on), plus the empty string.
NULL_TOKENS = ("NA", "N/A", "NULL", "null", "NaN", "nan", "None", "n/a", "#N/A", "<NA>", "")

# The shorter list that applies to the shopper export.
SHOPPER_NULL_TOKENS = ("NA", "N/A", "NULL", "null", "NaN", "None", "")

# Audience words that end a brand inside a product display name; matched in
# any case. "Women" is deliberately not one of them.
AUDIENCE_WORDS = ("Men", "Mens", "Unisex", "Boys", "Boy's", "Girls", "Girl's", "Kids", "Teen")

# Mark used for an empty table whose key is a UUID.
ZERO_UUID = "00000000-0000-0000-0000-000000000000"

# Lower- or upper-case 8-4-4-4-12 hexadecimal UUID text.
UUID_PATTERN = (
    r"^([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
    r"|[0-9A-F]{8}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12})$"
)

# Event names of the click stream.
EVENT_NAMES = ("HOMEPAGE", "SCROLL", "ITEM_DETAIL", "SEARCH", "CLICK", "PROMO_PAGE",
               "ADD_TO_CART", "ADD_PROMO", "BOOKING")

PAID_STATUS = "Success"
FAILED_STATUS = "Failed"

# Name of the click topic.
CLICK_TOPIC = "shop-clicks"
