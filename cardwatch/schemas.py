"""Input table schemas and message wire-format constants."""

PAYMENTS = (
    "seq BIGINT, ts TIMESTAMP, value DOUBLE, card_id BIGINT, user_id BIGINT, "
    "available_limit DOUBLE, latitude DOUBLE, longitude DOUBLE, "
    "anomaly BOOLEAN, anomaly_type STRING"
)
TOPIC_MESSAGES = "msg_seq BIGINT, topic STRING, appended_at TIMESTAMP, payload STRING"
BROKER_LOG = (
    "record_id BIGINT, topic STRING, partition_id BIGINT, msg_offset BIGINT, "
    "appended_at TIMESTAMP, payload STRING"
)
MERGED_LOG = (
    "record_id BIGINT, msg_seq BIGINT, topic STRING, partition_id BIGINT, msg_offset BIGINT, "
    "appended_at TIMESTAMP, order_time TIMESTAMP, n_deliveries BIGINT, n_missing BIGINT, "
    "payload STRING"
)
PROFILE_STORE = "store_key STRING, entries MAP<STRING,STRING>"
CARD_PROFILES = (
    "card_id BIGINT, user_id BIGINT, avg_value DOUBLE, std_dev DOUBLE, credit_limit DOUBLE, "
    "available_limit DOUBLE, last_lat DOUBLE, last_lon DOUBLE, last_ts TIMESTAMP, "
    "transaction_count BIGINT"
)
USER_PROFILES = "user_id BIGINT, cards ARRAY<BIGINT>, last_lat DOUBLE, last_lon DOUBLE"
ALARM_FEED = "alarm_seq BIGINT, alarm_time TIMESTAMP, card_id BIGINT, alarm_type STRING, card_id_2 BIGINT"
CARD_APPLICATIONS = (
    "application_seq BIGINT, card_id BIGINT, user_id BIGINT, avg_value DOUBLE, "
    "credit_limit DOUBLE, opened_at TIMESTAMP"
)
WATCH_REQUESTS = "request_id BIGINT, card_id BIGINT, user_id BIGINT, use_alarms BOOLEAN"
TOWNS = "town_id BIGINT, town_name STRING, latitude DOUBLE, longitude DOUBLE"

TABLES = {
    "payments": PAYMENTS,
    "topic_messages": TOPIC_MESSAGES,
    "broker_log": BROKER_LOG,
    "profile_store": PROFILE_STORE,
    "card_profiles": CARD_PROFILES,
    "user_profiles": USER_PROFILES,
    "alarm_feed": ALARM_FEED,
    "card_applications": CARD_APPLICATIONS,
    "watch_requests": WATCH_REQUESTS,
    "towns": TOWNS,
}

# Topic names in the message log.
TRANSACTIONS_TOPIC = "Transactions"
ALARMS_TOPIC = "Alarms"
PROFILES_TOPIC = "Profiles"

# Alarm types, as serialized in alarm messages.
NEGATIVE_TRANSACTION = "NegativeTransaction"
VERY_HIGH_VALUE = "VeryHighValue"
LIMIT_EXCEEDED = "LimitExceeded"
RAPID_TRANSACTIONS = "RapidTransactions"
PIN_AVOIDANCE = "PinAvoidance"
IMPOSSIBLE_TRAVEL = "ImpossibleTravel"
MANY_NO_PIN = "ManyTransactionsNoPin"
TEN_TIMES_AVERAGE = "TransactionTenTimesTheAverage"
DORMANT_CARD_ACTIVITY = "DormantCardActivity"
MULTI_CARD_DISTANCE = "MultiCardDistance"

THRESHOLD_ALARMS = (NEGATIVE_TRANSACTION, VERY_HIGH_VALUE, LIMIT_EXCEEDED)
PAIR_ALARMS = (RAPID_TRANSACTIONS, PIN_AVOIDANCE, IMPOSSIBLE_TRAVEL)
ALARM_TYPES = (
    *THRESHOLD_ALARMS,
    *PAIR_ALARMS,
    MANY_NO_PIN,
    TEN_TIMES_AVERAGE,
    DORMANT_CARD_ACTIVITY,
    MULTI_CARD_DISTANCE,
)

# Alarm table columns. Those after `alarm_date` are type-specific and null for other alarm types.
ALARM_TABLE_COLUMNS = """
    seq payment_seq alarm_type card_id alarm_time alarm_date
    value card_limit average
    previous_transaction_time current_transaction_time previous_value current_value
    current_lat current_lon previous_lat previous_lon distance_km time_diff_sec estimated_speed_kmh
    low_count burst_start transactions_in_burst
    user_id card_id_2 lat1 lon1 lat2 lon2 time_diff_seconds
""".split()
