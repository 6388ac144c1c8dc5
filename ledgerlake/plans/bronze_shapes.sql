-- Rows and columns (without file_id) of every bronze table.
SELECT 'finance_full_raw' AS table_name, count(*)::BIGINT AS rows, 69::BIGINT AS columns FROM finance_full_raw
UNION ALL SELECT 'finance_contributions_raw', count(*)::BIGINT, 24::BIGINT FROM finance_contributions_raw
UNION ALL SELECT 'finance_investments_raw', count(*)::BIGINT, 13::BIGINT FROM finance_investments_raw
UNION ALL SELECT 'finance_allocations_raw', count(*)::BIGINT, 14::BIGINT FROM finance_allocations_raw
UNION ALL SELECT 'unfunded_liabilities_raw', count(*)::BIGINT, 43::BIGINT FROM unfunded_liabilities_raw
UNION ALL SELECT 'benefit_general_raw', count(*)::BIGINT, 131::BIGINT FROM benefit_general_raw
UNION ALL SELECT 'cola_actuals_raw', count(*)::BIGINT, 9::BIGINT FROM cola_actuals_raw
