-- Enriched shipments whose delivery date has a fiscal period.
SELECT delivery.*, fiscal_year, fiscal_quarter, fiscal_week
FROM fulfillment_enriched AS delivery
JOIN fiscal_calendar ON calendar_date = delivered_date AND fiscal_year IS NOT NULL
