"""Row-level business rules: expected losses, demand, promotions and store risk."""
