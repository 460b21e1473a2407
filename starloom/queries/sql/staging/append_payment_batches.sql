${stage_payment}
