"""The six dashboard reports, plus views for charting them and reconciling their totals."""
