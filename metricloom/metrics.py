"""Names of the metrics exposed by the fleet's JVM targets and used in the analyses."""

UP = "up"
CPU_LOAD = "java_os_cpu_load"
HEAP_USED = "jvm_heap_used_bytes"
HEAP_LIMIT = "jvm_heap_limit_bytes"
THREADS = "jvm_threads_live"
GC_PAUSE_TOTAL = "jvm_gc_pause_seconds_total"
GC_LAST_PAUSE = "java_gc_last_pause_millis"
PROCESS_START = "process_started_seconds"

# Fraction of the heap limit above which a process is considered under heap pressure.
HEAP_PRESSURE_THRESHOLD = 0.8
