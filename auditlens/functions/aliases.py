"""Key spellings used by the log producers.

Producers write the same field under different keys. For every parsed field the
first spelling (in the order below) whose value is neither null nor '' wins.
Keys are case-sensitive.
"""

from __future__ import annotations

# Spellings of the parent objects that hold the fields.
BASE_KEYS = ("base", "Base")
OPERATION_KEYS = ("operation", "Operation")
ACT_KEYS = ("act", "Act")
OPTIONAL_KEYS = ("optional", "Optional")

# Field name -> (parent, spellings in priority order).
# Parent is one of: root, base, operation, act, optional.
FIELD_ALIASES: dict[str, tuple[str, tuple[str, ...]]] = {
    "infotype": ("root", ("infotype", "Infotype", "infoType")),
    "interface_no": ("root", ("interfaceNo", "interfaceId", "interfaceid", "interface",
                              "interfaceno", "interfaceNO", "Interface")),
    "raw_user_id": ("base", ("userId", "userid")),
    "user_type": ("base", ("userType", "usertype", "UserType", "Usertype")),
    "hostname": ("base", ("hostname", "hostName")),
    "client": ("base", ("client", "Client")),
    "ip": ("base", ("ip", "Ip")),
    "timestamp": ("base", ("timestamp", "Timestamp")),
    "original_logid": ("base", ("originallogid", "originalLogId")),
    "original_cmd": ("base", ("originalcmd", "originalCMD", "OriginalCMD")),
    "type": ("operation", ("type", "Type")),
    "abnormal": ("operation", ("abnormal", "Abnormal")),
    "opra_type": ("act", ("do", "doType", "action", "Do", "dotype", "DoType", "Dotype", "Action")),
    "data_class": ("optional", ("Class", "dataClass", "class", "DataClass", "dataclass", "Dataclass")),
    "table_name": ("optional", ("tablename", "tbname", "Tablename", "tableName", "tbName", "TBName")),
    "database_name": ("optional", ("dbname", "databasename", "Databasename", "databaseName", "dbName")),
    "field_name": ("optional", ("fieldname", "fdname", "fdName", "Fieldname")),
    "target_roleids": ("act", ("targetRoleIds", "targetroleids")),
    "target_userid": ("act", ("targetUserId", "TargetUserId", "targetuserId", "targetuserid", "TargetuserId")),
    "original": ("act", ("original", "Original")),
    "now": ("act", ("now", "Now")),
    "result": ("act", ("result", "Result")),
    "use_time": ("act", ("usetime", "useTime")),
    "affect": ("act", ("affect", "Affect")),
}

# Fields whose '!*!' marker stands for a double quote.
QUOTE_MARKER = "!*!"
QUOTED_FIELDS = ("original_cmd", "target_userid", "target_roleids")

# Object fields that a data-access message may carry in operation.optional.
OBJECT_FIELDS = ("data_class", "table_name", "database_name", "field_name")

# Parsed text fields, in output order.
PARSED_FIELDS = (
    "infotype", "interface_no", "raw_user_id", "user_type", "hostname", "client", "ip",
    "timestamp", "original_logid", "original_cmd", "type", "abnormal", "opra_type",
    "data_class", "table_name", "database_name", "field_name", "target_roleids",
    "target_userid", "original", "now", "result", "use_time", "affect",
)
