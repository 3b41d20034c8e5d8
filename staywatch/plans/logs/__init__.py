"""Jobs on the text logs that gateways write, one `name,gender,minutes` line per stay."""
