SELECT entry_id AS action_id, symbol, 'split' AS kind, ex_date, ratio FROM vendor_splits
