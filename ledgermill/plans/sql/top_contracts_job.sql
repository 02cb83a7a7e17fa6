SELECT place, address, total_value FROM top_contracts
