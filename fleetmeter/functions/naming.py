"""Per-platform rules for deriving the function or node name of a series from its labels.

A *raw name* is the name extracted from the labels. ``normalize_function_name`` converts it to the canonical
name used in storage, which is the same on every platform.
"""

from fleetmeter.functions.labels import label
from fleetmeter.functions.sql import any_of

OPENFAAS = "OPENFAAS"
OPENWHISK = "OPENWHISK"
AWS = "AWS"
GCF = "GCF"
SELF_HOSTED_PLATFORMS = (OPENFAAS, OPENWHISK)
PLATFORMS = (OPENFAAS, OPENWHISK, AWS, GCF)

# Fallback names for series whose labels do not identify a function or node.
UNATTRIBUTED = "None"
GATEWAY_SYSTEM_NAME = "System"
DEFAULT_NODE = "test"

# Markers that the platforms add to function and pod names.
OPENFAAS_SUFFIX = ".openfaas-fn"
GUEST_MARKER = "-guest-"

# Metric families, identified by name prefix or suffix.
POD_METRIC_PREFIXES = ("kube_pod_", "container_", "node_namespace_pod_container")
PLATFORM_METRIC_PREFIXES = ("gateway_", "openwhisk_action_")
COUNTER_SUFFIXES = ("_total", "_sum", "_count", "_bucket")

IS_POD_METRIC = any_of(
    f"startswith(metric, '{prefix}')" for prefix in POD_METRIC_PREFIXES
)
IS_PLATFORM_METRIC = any_of(
    f"startswith(metric, '{prefix}')" for prefix in PLATFORM_METRIC_PREFIXES
)
IS_COUNTER = any_of(f"endswith(metric, '{suffix}')" for suffix in COUNTER_SUFFIXES)
IS_ATTRIBUTED = f"raw_name != '{UNATTRIBUTED}'"

# All labels used by the rules below.
NAMING_LABELS = (
    "pod",
    "node",
    "instance",
    "function_name",
    "faas_function",
    "container",
    "action",
)

# Pod metrics carry a node label, whereas node exporters report their own address in the instance label.
POD_NODE = label("node", DEFAULT_NODE)
EXPORTER_NODE = label("instance", DEFAULT_NODE)


def remove_hyphens(name: str) -> str:
    """Remove all hyphens from a name."""
    return f"replace({name}, '-', '')"


def function_from_deployment_pod(pod: str) -> str:
    """``resize-5d8f-x2k`` is a pod of ``resize.openfaas-fn``: Kubernetes adds the last two tokens."""
    hyphen_count = f"(octet_length({pod}) - octet_length({remove_hyphens(pod)}))"
    deployment = f"substring_index({pod}, '-', greatest({hyphen_count} - 1, 0))"
    return f"coalesce(concat({deployment}, '{OPENFAAS_SUFFIX}'), '{UNATTRIBUTED}')"


def function_from_guest_pod(pod: str) -> str:
    """Extract the action name after the last guest marker, e.g. ``wsk-1-guest-re-size`` maps to ``resize``."""
    action = f"substring_index({pod}, '{GUEST_MARKER}', -1)"
    return f"coalesce({remove_hyphens(action)}, '{UNATTRIBUTED}')"


def function_from_pod(platform: str) -> str:
    """Extract the raw function name from a pod-level series on a self-hosted platform."""
    extractors = {
        OPENFAAS: function_from_deployment_pod,
        OPENWHISK: function_from_guest_pod,
    }
    return extractors[platform](label("pod"))


def function_from_labels(platform: str) -> str:
    """Extract the raw function name from a series exported by the self-hosted platform itself."""
    gateway_names = [
        label("function_name"),
        label("faas_function"),
        label("container", GATEWAY_SYSTEM_NAME),
    ]
    return {
        OPENFAAS: f"coalesce({', '.join(gateway_names)})",
        OPENWHISK: remove_hyphens(label("action", UNATTRIBUTED)),
    }[platform]


def normalize_function_name(name: str, platform: str) -> str:
    """Convert a raw function name to its canonical form. OpenFaaS names without the namespace suffix are unchanged."""
    if platform != OPENFAAS:
        return remove_hyphens(name)
    base_name = f"substring_index({name}, '{OPENFAAS_SUFFIX}', 1)"
    return f"IF(endswith({name}, '{OPENFAAS_SUFFIX}'), {remove_hyphens(base_name)}, {name})"
