WITH signals AS ${momentum_signal} FROM ${new_signal_facts}
