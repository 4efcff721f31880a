FROM ${tape_indicators} WHERE signal
