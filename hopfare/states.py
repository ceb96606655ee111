"""Order states and task types for the order queue. Clients send these exact strings."""

# Order states, in lifecycle order.
CREATED = "Criado"
PENDING = "Pendente"
APPROVED = "Aprovado"
DECLINED = "Reprovado"
CANCELLED = "Cancelado"

# Valid customer responses to a quote.
DECISION_STATES = (APPROVED, DECLINED)

# Task types that a queue message can request from the worker.
QUOTE_TASK = "quote"
SETTLE_TASK = "settle"
