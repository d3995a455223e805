"""Column expressions shared by the models: money, ratings, names, ratios and dates."""
