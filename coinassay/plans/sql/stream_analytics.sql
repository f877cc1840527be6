${coin_analytics}
