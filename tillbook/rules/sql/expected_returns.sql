SELECT sales_id, probability::DOUBLE AS return_probability, refund::DOUBLE AS expected_refund
FROM exact_return_scores
