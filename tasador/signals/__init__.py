"""Generation and aggregation of buy, sell and hold signals from price predictions."""
