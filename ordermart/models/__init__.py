"""Order log models: open-day nowcasts, revenue forecasts, payment probability, segmentation and anomaly detection."""
