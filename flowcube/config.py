"""Constants shared by the jobs: feature lists, time layout and thresholds.

Every value here is a default; the functions that use them take parameters.
"""

# The 13 model features, in model input order.
FEATURES = [
    "flow_duration",
    "fwd_packets",
    "bwd_packets",
    "fwd_bytes",
    "bwd_bytes",
    "bytes_per_sec",
    "packets_per_sec",
    "pkt_len_mean",
    "pkt_len_std",
    "syn_count",
    "ack_count",
    "down_up_ratio",
    "pkt_size_avg",
]

# Features stored as doubles (only these can hold infinities).
DOUBLE_FEATURES = [
    "bytes_per_sec",
    "packets_per_sec",
    "pkt_len_mean",
    "pkt_len_std",
    "down_up_ratio",
    "pkt_size_avg",
]

# The subset of features carried by the replay stream view.
STREAM_FEATURES = [
    "flow_duration",
    "bytes_per_sec",
    "packets_per_sec",
    "pkt_len_mean",
    "pkt_len_std",
    "syn_count",
    "ack_count",
    "pkt_size_avg",
    "down_up_ratio",
]

# Columns a flow must have (non-null, non-NaN) to count as complete, in the
# order used to name the first missing one.
REQUIRED_COLUMNS = ["event_ts"] + FEATURES + ["dst_port", "label"]

# The label that marks benign traffic; any other string is an attack.
BENIGN_LABEL = "BENIGN"

# Bucket width of the time hierarchy and the afternoon periods over hour of day:
# (first hour, end hour exclusive, period name), in period order.
BUCKET_MINUTES = 5
PERIODS = [
    (12, 14, "early_afternoon"),
    (14, 16, "mid_afternoon"),
    (16, 18, "late_afternoon"),
]

# Well-known destination ports and their service names.
SERVICE_PORTS = {
    21: "FTP",
    22: "SSH",
    25: "SMTP",
    53: "DNS",
    80: "HTTP",
    110: "POP3",
    143: "IMAP",
    443: "HTTPS",
    3306: "MySQL",
    3389: "RDP",
    8080: "HTTP-Alt",
}
# Port range classes for ports not named above.
PRIVILEGED_BELOW = 1024
DYNAMIC_FROM = 49152

# Replay stream: rows per window and windows of history.
BATCH_SIZE = 500
HISTORY_WINDOWS = 30

# Alert rules: (rule_no, alert_type, severity).
ALERT_RULES = [
    (1, "SYN Flood", "HIGH"),
    (2, "Port Scan Burst", "MEDIUM"),
    (3, "Attack Ratio Spike", "CRITICAL"),
]
SYN_FLOOD_MIN = 50          # fires above this many SYN-only attack flows
SCAN_BURST_MIN = 30         # fires above this many fast small-packet attacks
SCAN_SMALL_PACKET = 50.0    # pkt_len_mean below this is a small packet
SCAN_RATE_QUANTILE = 0.75   # packet rate must exceed this window quantile
RATIO_MIN_FLOWS = 100       # ratio spike needs more flows than this
RATIO_SPIKE = 0.8           # and an attack share above this

# Synthetic time for untimed flows: start and span.
SYNTHETIC_START = "2017-07-07 13:00:00"
SYNTHETIC_HOURS = 4

SEED = 42
