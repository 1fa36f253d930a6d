FROM closed_ticks
