"""The business jobs, by area: prices, billing, analytics, catalogue, stock, picking and stores."""
