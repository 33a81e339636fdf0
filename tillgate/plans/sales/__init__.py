"""Jobs that load and maintain the bill, line, payment, product and refund tables."""
