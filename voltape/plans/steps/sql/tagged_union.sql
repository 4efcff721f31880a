FROM ${load_sides}
