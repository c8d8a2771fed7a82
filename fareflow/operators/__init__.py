"""DataFrame-to-DataFrame building blocks: encoders, scaler, least squares, prefix scans."""
