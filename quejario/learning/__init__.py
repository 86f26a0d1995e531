"""Models trained on complaint data: risk scores, rates, forecasts, segments and topics."""
