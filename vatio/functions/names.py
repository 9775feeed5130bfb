"""Constant names of the stored data.

The stored column names and label values are Spanish, as written by the
exporters and read by the reports; they are kept verbatim.
"""

# Metric names of the raw scraped samples.
MEMORY_GAUGE = "container_memory_usage_bytes"
CPU_COUNTER = "container_cpu_usage_seconds_total"
NET_RECEIVE_COUNTER = "container_network_receive_bytes_total"
NET_TRANSMIT_COUNTER = "container_network_transmit_bytes_total"

# Label that names the service (container) of a series.
SERVICE_LABEL = "container_label_com_docker_compose_service"

# Container name used when a series carries no service label.
UNKNOWN_CONTAINER = "desconocido"

# History metric tags: (metrica, unidad).
MEMORY_METRIC, MEMORY_UNIT = "memory_usage", "MiB"
CPU_METRIC, CPU_UNIT = "cpu_usage", "percent"

# Network directions: received, sent.
DIRECTION_RECEIVED, DIRECTION_SENT = "recibido", "enviado"

# Period labels of the before/after report: before, after.
PERIOD_BEFORE, PERIOD_AFTER = "antes", "despues"

# Trend labels of the forecast report: ascending, descending, stable.
TREND_UP = "tendencia_ascendente"
TREND_DOWN = "tendencia_descendente"
TREND_FLAT = "tendencia_estable"

# Default model label of stored forecasts.
DEFAULT_MODEL = "regresion_lineal_r"

# Containers exported when none are chosen.
DEFAULT_CONTAINERS = ["Nodo-principal", "mysql-practica", "hive", "datos-1", "datos-2"]

# File name prefixes of exported history windows and forecast runs.
HISTORY_FILE_PREFIX = "metricas_"
FORECAST_FILE_PREFIX = "prediccion_cpu_"

# Time layouts: text times in files, and compact stamps in file names.
TEXT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
STAMP_FORMAT = "yyyyMMdd'T'HHmmss'Z'"

# Bytes per MiB.
MIB = 1048576.0
