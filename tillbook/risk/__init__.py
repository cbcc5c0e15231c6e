"""Early-warning model that predicts and explains next-year margin risk per store and category."""
