"""Column expressions shared by the jobs: number parsing, null-aware sums and ratios, slugs, keys."""
