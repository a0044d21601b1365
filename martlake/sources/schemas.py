"""Declared schemas of the raw daily extracts.

Readers always apply these instead of inferring, so a drifting file fails loudly and scans
read only the declared columns.
"""

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType,
)

MONEY = DecimalType(16, 2)
TIME = TimestampNTZType()


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SKU_INFO = _schema(
    ("id", LongType()), ("spu_id", LongType()), ("price", MONEY), ("sku_name", StringType()),
    ("sku_desc", StringType()), ("weight", DecimalType(16, 2)), ("tm_id", LongType()),
    ("category3_id", LongType()), ("sku_default_img", StringType()), ("is_sale", BooleanType()),
    ("create_time", TIME), ("operate_time", TIME), ("dt", DateType()),
)

USER_INFO = _schema(
    ("id", LongType()), ("name", StringType()), ("phone_num", StringType()), ("email", StringType()),
    ("user_level", StringType()), ("birthday", DateType()), ("gender", StringType()),
    ("create_time", TIME), ("operate_time", TIME), ("dt", DateType()),
)

ORDER_INFO = _schema(
    ("id", LongType()), ("user_id", LongType()), ("province_id", LongType()),
    ("order_status", StringType()), ("create_time", TIME), ("operate_time", TIME),
    ("original_total_amount", MONEY), ("activity_reduce_amount", MONEY),
    ("coupon_reduce_amount", MONEY), ("total_amount", MONEY), ("dt", DateType()),
)

ORDER_DETAIL = _schema(
    ("id", LongType()), ("order_id", LongType()), ("sku_id", LongType()), ("sku_name", StringType()),
    ("create_time", TIME), ("sku_num", LongType()), ("order_price", MONEY),
    ("split_total_amount", MONEY), ("split_activity_amount", MONEY), ("split_coupon_amount", MONEY),
    ("dt", DateType()),
)

PAYMENT_INFO = _schema(
    ("id", LongType()), ("order_id", LongType()), ("user_id", LongType()),
    ("payment_type", StringType()), ("payment_status", StringType()), ("total_amount", MONEY),
    ("create_time", TIME), ("callback_time", TIME), ("dt", DateType()),
)

ORDER_STATUS_LOG = _schema(
    ("id", LongType()), ("order_id", LongType()), ("order_status", StringType()),
    ("create_time", TIME), ("dt", DateType()),
)

CART_INFO = _schema(
    ("id", LongType()), ("user_id", StringType()), ("sku_id", LongType()), ("sku_name", StringType()),
    ("sku_num", LongType()), ("is_ordered", StringType()), ("create_time", TIME), ("dt", DateType()),
)

FAVOR_INFO = _schema(
    ("id", LongType()), ("user_id", LongType()), ("sku_id", LongType()), ("spu_id", LongType()),
    ("is_cancel", StringType()), ("create_time", TIME), ("dt", DateType()),
)

LOG_COMMON = _schema(
    ("ar", StringType()), ("ba", StringType()), ("ch", StringType()), ("md", StringType()),
    ("mid", StringType()), ("os", StringType()), ("sid", StringType()), ("uid", StringType()),
    ("vc", StringType()),
)

LOG_PAGE = _schema(
    ("page_id", StringType()), ("last_page_id", StringType()), ("item", StringType()),
    ("item_type", StringType()), ("from_pos_id", StringType()), ("from_pos_seq", StringType()),
    ("refer_id", StringType()), ("during_time", LongType()),
)

BEHAVIOR_LOG = StructType([
    StructField("common", LOG_COMMON, True),
    StructField("page", LOG_PAGE, True),
    StructField("ts", LongType(), True),
    StructField("dt", DateType(), True),
])

STUDENTS = _schema(
    ("student_id", LongType()), ("student_name", StringType()), ("gender", StringType()),
    ("class_id", LongType()), ("class_name", StringType()), ("grade", StringType()),
    ("enroll_date", DateType()),
)

SCORES = _schema(
    ("score_id", LongType()), ("student_id", LongType()), ("subject", StringType()),
    ("score", DecimalType(5, 2)), ("exam_date", DateType()),
)

LISTING_PAGES = _schema(
    ("page_id", LongType()), ("url", StringType()), ("html", StringType()), ("crawl_time", TIME),
    ("page_no", IntegerType()),
)

EXTRACTS = {
    "sku_info": SKU_INFO,
    "user_info": USER_INFO,
    "order_info": ORDER_INFO,
    "order_detail": ORDER_DETAIL,
    "payment_info": PAYMENT_INFO,
    "order_status_log": ORDER_STATUS_LOG,
    "cart_info": CART_INFO,
    "favor_info": FAVOR_INFO,
    "behavior_log": BEHAVIOR_LOG,
    "students": STUDENTS,
    "scores": SCORES,
    "listing_pages": LISTING_PAGES,
}

HOLIDAYS = _schema(("date_id", DateType()), ("holiday_name", StringType()))
