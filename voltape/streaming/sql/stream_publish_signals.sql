WITH signals AS ${stream_first_signal} FROM ${new_signal_facts}
