"""Column expressions: ids, times, quality flags, watershed codes and names."""
