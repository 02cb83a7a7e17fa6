SELECT place, miner, total_size FROM top_miners
