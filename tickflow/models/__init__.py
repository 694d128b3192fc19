"""Models trained on stored trades: activity, price direction, liquidity and anomalies."""
