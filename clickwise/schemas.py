"""Fixed schemas of every input and result table.

Inputs are always read with these schemas, bound by column name, never inferred.
"""

from pyspark.sql import types as T

USER_VISIT_ACTION = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("action_time", T.StringType()),
        T.StructField("search_keyword", T.StringType()),
        T.StructField("click_category_id", T.LongType()),
        T.StructField("click_product_id", T.LongType()),
        T.StructField("order_category_ids", T.StringType()),
        T.StructField("order_product_ids", T.StringType()),
        T.StructField("pay_category_ids", T.StringType()),
        T.StructField("pay_product_ids", T.StringType()),
        T.StructField("city_id", T.LongType()),
    ]
)

USER_INFO = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("professional", T.StringType()),
        T.StructField("gender", T.StringType()),
    ]
)

CITY_INFO = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("area", T.StringType()),
    ]
)

PRODUCT_INFO = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("extend_info", T.StringType()),
    ]
)

# One message of the ad-click topic, as delivered by the message broker.
ADS_LOG = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

ADS_BLACKLIST = T.StructType([T.StructField("user_id", T.StringType())])

TABLE_SCHEMAS = {
    "user_visit_action": USER_VISIT_ACTION,
    "user_info": USER_INFO,
    "city_info": CITY_INFO,
    "product_info": PRODUCT_INFO,
    "ads_log": ADS_LOG,
    "ads_blacklist": ADS_BLACKLIST,
}

ACTION_COLUMNS = [f.name for f in USER_VISIT_ACTION.fields]

# A parsed ad click: the message coordinates, then the typed fields of its text.
AD_CLICK = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("day", T.StringType()),
        T.StructField("minute", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("ads_id", T.StringType()),
    ]
)

AD_CLICK_COLUMNS = [f.name for f in AD_CLICK.fields]

AD_REJECT = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
