"""DataFrame -> DataFrame operators: cleaning, bars, candles, sectors, alerts, patterns, sinks."""
